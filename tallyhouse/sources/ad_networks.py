"""Report schemas for each ad network and their mappings to a common schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from tallyhouse.functions.numbers import parse_bigint
from tallyhouse.functions.text import first_non_empty
from tallyhouse.warehouse.spec import metrics, optional, required

# The common schema. ``item`` identifies the reported entity: a keyword, campaign name or campaign ID.
AD_RECORD_FIELDS = (
    *required("date", "date"),
    *required("string", "item"),
    *optional("string", "item_name"),
    *metrics("bigint", "impressions", "clicks", "installs", "conversions", "reach"),
    *metrics("decimal(10,2)", "spend", "cpt", "cpm"),
    *metrics("decimal(10,4)", "ecpm", "ecpc"),
)


@dataclass(frozen=True)
class AdNetwork:
    """An ad network's report format.

    Attributes:
        path: JSON path to the array of records in a response.
        layout: The SQL type of each record field. Numbers are read as strings and cast later.
        columns: Maps columns of :data:`AD_RECORD_FIELDS` to SQL expressions for their string values in ``record``.
        wanted: SQL predicate that selects the records to load.
        listed_parents_only: Whether to load responses only for campaigns or accounts in the parent listing.
        adds_up: Whether an item's records from different parents, or on the same page, are additive.
            Otherwise they are treated as versions of the same record.
    """

    name: str
    path: str
    layout: Mapping[str, str]
    columns: Mapping[str, str]
    wanted: str = "true"
    listed_parents_only: bool = False
    adds_up: bool = False


def _string_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def fields_ddl(field_types: Mapping[str, str]) -> str:
    """Format field names and types as the DDL field list of a ``struct<...>`` type."""
    return ", ".join(f"{name}: {sql_type}" for name, sql_type in field_types.items())


def _struct_type(*string_fields: str, **typed_fields: str) -> str:
    return f"struct<{fields_ddl(_string_fields(*string_fields) | typed_fields)}>"


def _from_micros(micros: str) -> str:
    """Convert micros to currency units as a string. Non-bigint values pass through to be rejected downstream."""
    return f"coalesce(string({parse_bigint(micros)} * 0.000001BD), {micros})"


def _attribute_or_field(field: str) -> str:
    return f"IF(record.attributes IS NULL, record.{field}, record.attributes.{field})"


APPLE = AdNetwork(
    "apple",
    path="data.reportingDataResponse.row",
    layout={
        "metadata": _struct_type("keywordText"),
        "total": _struct_type(
            "impressions",
            "taps",
            "installs",
            localSpend=_struct_type("amount"),
            avgCPT=_struct_type("amount"),
        ),
    },
    columns={
        "date": "string(request_date)",
        "item": "coalesce(record.metadata.keywordText, '(unknown)')",
        "impressions": "record.total.impressions",
        "clicks": "record.total.taps",
        "installs": "record.total.installs",
        "spend": "record.total.localSpend.amount",
        "cpt": "record.total.avgCPT.amount",
    },
    wanted="record.total IS NOT NULL",
    listed_parents_only=True,
    adds_up=True,
)

GOOGLE = AdNetwork(
    "google",
    path="results",
    layout={
        "campaign": _struct_type("name", "status"),
        "segments": _struct_type("date"),
        "metrics": _struct_type("impressions", "clicks", "cost_micros", "conversions"),
    },
    columns={
        "date": "record.segments.date",
        "item": "coalesce(record.campaign.name, '')",
        "impressions": "record.metrics.impressions",
        "clicks": "record.metrics.clicks",
        "conversions": "record.metrics.conversions",
        "spend": _from_micros("record.metrics.cost_micros"),
    },
    wanted="record.campaign.status = 'ENABLED' AND record.segments.date = string(request_date)",
)

META = AdNetwork(
    "meta",
    path="data",
    layout=_string_fields(
        "date_start", "campaign_name", "impressions", "clicks", "spend", "reach", "cpm"
    ),
    columns={
        "date": "coalesce(record.date_start, string(request_date))",
        "item": "coalesce(record.campaign_name, '(unknown)')",
        **{
            name: f"record.{name}"
            for name in ("impressions", "clicks", "reach", "spend", "cpm")
        },
    },
)

_REDDIT_METRICS = ("impressions", "clicks", "spend", "ecpm", "ecpc")
_REDDIT_FIELDS = (
    "date",
    "date_start",
    "campaign_id",
    "campaign_name",
    *_REDDIT_METRICS,
)

REDDIT = AdNetwork(
    "reddit",
    path="data",
    layout={
        **_string_fields(*_REDDIT_FIELDS),
        "attributes": _struct_type(*_REDDIT_FIELDS),
    },
    columns={
        "date": first_non_empty(
            _attribute_or_field("date"), _attribute_or_field("date_start")
        ),
        "item": f"coalesce({_attribute_or_field('campaign_id')}, '')",
        "item_name": f"coalesce({_attribute_or_field('campaign_name')}, '')",
        **{name: _attribute_or_field(name) for name in _REDDIT_METRICS},
    },
    listed_parents_only=True,
)

NETWORKS = (APPLE, GOOGLE, META, REDDIT)
CHANNELS = tuple(network.name for network in NETWORKS)

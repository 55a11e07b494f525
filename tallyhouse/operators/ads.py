"""Ad report transformations, from raw API responses to the latest daily metrics.

All networks share the same steps, in a single pass over the responses: :func:`parse_ad_records` parses and
validates them, :func:`get_latest_records` drops records superseded by later fetches, and a final projection
maps the result to each network's table schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import cast_money, rounded_ratio, widened
from tallyhouse.functions.sql import (
    case_by_value,
    literal,
    aliased_columns,
    is_in,
    struct_of,
)
from tallyhouse.operators.rows import top_k_per_group, join_skewed_lookup
from tallyhouse.sources.ad_networks import (
    AD_RECORD_FIELDS,
    NETWORKS,
    REDDIT,
    AdNetwork,
    fields_ddl,
)
from tallyhouse.sources.json_pages import (
    FAILED,
    UNREADABLE,
    read_json_pages,
    with_parsed_content,
)
from tallyhouse.warehouse.validation import (
    SUM_OVERFLOW,
    filter_valid_rows,
    conform_to_schema,
    flag_duplicates,
    refused,
)

# Deduplication key across fetches. ``scope`` is the parent ID if metrics are additive across parents, else ''.
RESTATEMENT_KEY = ("channel", "date", "scope", "item")
FETCH_ORDER = ("fetched_at", "response_id")
KEYWORDS_PER_CAMPAIGN = 1000
NOT_AN_OBJECT = "not_an_object"

# Aggregations for the additive count metrics. A sum is null if it overflows a bigint.
COUNT_SUMS = {
    name: f"try_sum(coalesce({name}, 0))"
    for name in ("impressions", "clicks", "installs")
}
SUMS_FIT_BIGINT = " AND ".join(f"{name} IS NOT NULL" for name in COUNT_SUMS)

_IS_ADDITIVE = is_in(
    "channel", (network.name for network in NETWORKS if network.adds_up)
)
# Sort key for an item's versions. For additive networks, all records on a page share one version.
_VERSION_ORDER = (*FETCH_ORDER, f"IF({_IS_ADDITIVE}, 0, record_no)")
_BATCH_KEY = ("parent_id", "request_date", "fetched_at")


def filter_by_listed_parents(pages: DataFrame, parents: DataFrame) -> DataFrame:
    """Drop responses for campaigns and accounts missing from ``parents``, for networks that have a listing.

    The listing grows with the number of accounts, so Spark is left to choose the join strategy: a broadcast
    while the listing is small, and splitting skewed parent keys once it is not.
    """
    reddit_account_id = "coalesce(nullif(id, ''), nullif(account_id, ''))"
    parent_id = case_by_value(
        "network", {REDDIT.name: reddit_account_id}, otherwise="id"
    )
    listed_parents = parents.select(
        "network", *aliased_columns(parent_id=parent_id, _listed="true")
    ).distinct()
    needs_listing = is_in(
        "network", (network.name for network in NETWORKS if network.listed_parents_only)
    )
    joined = join_skewed_lookup(pages, listed_parents, ["network", "parent_id"])
    return joined.filter(f"_listed OR NOT {needs_listing}").drop("_listed")


def parse_ad_records(
    pages: DataFrame, networks: Sequence[AdNetwork] = NETWORKS
) -> DataFrame:
    """Parse responses from ``networks`` into one typed row per record that passes its network's filter.

    Each invalid response or array element also produces a row. Rows that cannot be loaded have a
    ``reject_reason`` and keep the source data in ``payload``.
    """

    def case_by_network(expressions: Sequence[str | None]) -> str:
        if len(networks) == 1:
            return expressions[0]
        return case_by_value(
            "network", {n.name: sql for n, sql in zip(networks, expressions) if sql}
        )

    field_types = {
        name: sql_type
        for network in networks
        for name, sql_type in network.layout.items()
    }
    records = read_json_pages(
        pages.filter(is_in("network", (network.name for network in networks))),
        case_by_network([literal(network.path) for network in networks]),
        fields_ddl(field_types),
    )
    record_filter = case_by_network([network.wanted for network in networks])
    columns = dict.fromkeys(name for network in networks for name in network.columns)
    raw_records = records.filter(
        f"fault IS NOT NULL OR IF(record IS NULL, record_no > 0, {record_filter})"
    ).selectExpr(
        "network AS channel",
        f"IF({case_by_network([literal(network.adds_up) for network in networks])}, parent_id, '') AS scope",
        *(
            f"{case_by_network([n.columns.get(name) for n in networks])} AS {name}"
            for name in columns
        ),
        "* EXCEPT (network, page_no, http_status)",
    )
    return conform_to_schema(raw_records, AD_RECORD_FIELDS).selectExpr(
        "* EXCEPT (fault, body, record, reject_reason)",
        f"coalesce(fault, IF(record IS NULL, {literal(NOT_AN_OBJECT)}, reject_reason)) AS reject_reason",
        "coalesce(body, IF(reject_reason IS NULL, NULL, to_json(record))) AS payload",
    )


def get_latest_records(
    records: DataFrame, per: Sequence[str] = RESTATEMENT_KEY
) -> DataFrame:
    """Return the latest version of the valid :func:`parse_ad_records` rows for each ``per`` key.

    Spark drops superseded records within each task before the shuffle, so skewed keys are not a problem.
    """
    order_by = ", ".join(f"{expr} DESC" for expr in _VERSION_ORDER)
    rank_expr = f"rank() OVER (PARTITION BY {', '.join(per)} ORDER BY {order_by})"
    return (
        filter_valid_rows(records)
        .drop("payload")
        .select("*", *aliased_columns(_age=rank_expr))
        .filter("_age = 1")
        .drop("_age")
    )


def restatements(records: DataFrame) -> DataFrame:
    """Count restated keywords or campaigns per date and channel, with the first and latest reported spend.

    A fetch is all responses sharing a ``fetched_at``, deduplicated as in a load. An item is restated if any
    loaded metric differs between two of its fetches, even if the change was later reverted.
    This shows how long daily metrics stay provisional, and therefore how long they are worth refetching.
    """
    metric_fields = [
        field
        for field in AD_RECORD_FIELDS
        if field.is_numeric and field.name in records.columns
    ]
    sum_exprs = (
        f"sum({widened(f.name) if f.type == 'bigint' else f.name}) AS {f.name}"
        for f in metric_fields
    )
    fetch_key = (*RESTATEMENT_KEY, "fetched_at")
    versions = (
        get_latest_records(records, per=fetch_key)
        .groupBy(*fetch_key)
        .agg(*aliased_columns(figures=struct_of(sum_exprs)))
    )
    item_aggs = aliased_columns(
        is_restated="min(figures) != max(figures)",
        first="min_by(figures.spend, fetched_at)",
        latest="max_by(figures.spend, fetched_at)",
    )
    daily_aggs = aliased_columns(
        items="count(*)",
        restated_items="count_if(is_restated)",
        first_spend=cast_money("sum(first)"),
        latest_spend=cast_money("sum(latest)"),
    )
    return (
        versions.groupBy(*RESTATEMENT_KEY)
        .agg(*item_aggs)
        .groupBy("date", "channel")
        .agg(*daily_aggs)
    )


def search_keywords(current: DataFrame) -> DataFrame:
    """Aggregate by date and keyword across campaigns, recomputing cost per tap when records are combined.

    Groups whose counts overflow are excluded; see :func:`refused_keywords`.
    """
    recomputed_cpt = rounded_ratio("sum(spend)", COUNT_SUMS["clicks"], 18, 2)
    cost_aggs = aliased_columns(
        spend=cast_money("sum(spend)"),
        cpt=cast_money(f"IF(count(*) = 1, max(cpt), coalesce({recomputed_cpt}, 0))"),
    )
    totals = current.groupBy("date", *aliased_columns(keyword="item")).agg(
        *aliased_columns(**COUNT_SUMS), *cost_aggs
    )
    return totals.filter(SUMS_FIT_BIGINT).withColumnRenamed("clicks", "taps")


def refused_keywords(records: DataFrame) -> DataFrame:
    """Return the quarantine rows for a keyword load."""
    return refused(records, "response_id").union(
        find_count_overflows(get_latest_records(records), ["date", "item"])
    )


def find_count_overflows(current: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a quarantine row for each key whose summed counts overflow a bigint, attributed to its last record."""
    totals = current.groupBy(*key_cols).agg(
        *aliased_columns(
            **COUNT_SUMS, last=f"max({struct_of([*FETCH_ORDER, 'record_no'])})"
        )
    )
    reject_cols = aliased_columns(
        reject_reason=literal(SUM_OVERFLOW), payload=f"to_json({struct_of(key_cols)})"
    )
    return refused(
        totals.filter(f"NOT ({SUMS_FIT_BIGINT})").select("last.*", *reject_cols),
        "response_id",
    )


def google_campaigns(current: DataFrame) -> DataFrame:
    """Return one row per date and enabled campaign."""
    return current.selectExpr(
        "date", "item AS campaign", "impressions", "clicks", "spend", "conversions"
    )


def meta_campaigns(current: DataFrame) -> DataFrame:
    """Return one row per date and campaign name, across accounts."""
    metric_cols = ("impressions", "clicks", "spend", "reach", "cpm")
    return current.selectExpr("date", "item AS campaign", *metric_cols, *FETCH_ORDER)


def reddit_campaigns(current: DataFrame) -> DataFrame:
    """Return one row per date and campaign ID from overlapping weekly reports."""
    return current.select(
        "date",
        *aliased_columns(campaign_id="item", campaign_name="item_name"),
        "impressions",
        "clicks",
        *aliased_columns(spend_usd="spend", cpm="ecpm", cpc="ecpc"),
        *FETCH_ORDER,
    )


def top_keywords_per_campaign(
    current: DataFrame, k: int = KEYWORDS_PER_CAMPAIGN
) -> DataFrame:
    """Return the top ``k`` keyword records by impressions for each search campaign and date."""
    top_keywords = top_k_per_group(
        current, ["scope", "date"], [F.desc("impressions"), "item", "record_no"], k
    )
    return top_keywords.selectExpr(
        "scope AS campaign_id",
        "date",
        "rank",
        "item AS keyword",
        "impressions",
        "clicks AS taps",
        "installs",
        "spend",
    )


def flag_duplicate_keys(records: DataFrame) -> DataFrame:
    """Reject :func:`parse_ad_records` rows with a duplicate key within their batch (the pages of one fetch).

    This is stricter than a load, which keeps the last record for each key.
    """
    return flag_duplicates(records, [*_BATCH_KEY, "date", "item"])


def validate_batches(flagged_records: DataFrame) -> DataFrame:
    """Return each campaign record with its reject reason and whether its entire batch is valid."""
    records = flagged_records.filter(
        f"record_no > 0 AND NOT reject_reason <=> {literal(NOT_AN_OBJECT)}"
    )
    invalid_batches = (
        records.filter("reject_reason IS NOT NULL")
        .groupBy(*_BATCH_KEY)
        .agg(*aliased_columns(refusals="count(*)"))
    )
    return join_skewed_lookup(records, invalid_batches, _BATCH_KEY).selectExpr(
        "response_id",
        "record_no",
        "date",
        "item AS campaign",
        "IF(reject_reason IS NULL, spend, NULL) AS spend",
        "reject_reason",
        "refusals IS NULL AS batch_ok",
    )


def page_audit(pages: DataFrame) -> DataFrame:
    """Count failed, unreadable, empty and non-empty responses, and their records, per network and date."""
    path = case_by_value(
        "network",
        {network.name: literal(network.path) for network in NETWORKS},
        "'data'",
    )
    page_sizes = with_parsed_content(pages, path, "array<struct<>>").selectExpr(
        "network", "request_date", "fault", "coalesce(array_size(content), 0) AS size"
    )
    return page_sizes.groupBy("network", "request_date").agg(
        *aliased_columns(
            responses="count(*)",
            failed=f"count_if(fault = '{FAILED}')",
            unreadable=f"count_if(fault = '{UNREADABLE}')",
            empty="count_if(fault IS NULL AND size = 0)",
            with_records="count_if(size > 0)",
            records="sum(size)",
        )
    )

"""Spend and performance reports for paid channels.

These reports take *paid rows*: ``channel``, ``date``, ``item`` (a keyword or campaign), ``impressions``,
``clicks``, ``spend`` and ``installs``. Current ad records have that schema, and :func:`paid_rows` normalizes
the stored tables to it. Totals that overflow a bigint are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.numbers import cast_money, ratio
from tallyhouse.functions.sql import (
    first_matching_label,
    literal,
    aliased_columns,
    is_in,
    explode_rows,
)
from tallyhouse.operators.rows import union_by_name
from tallyhouse.sources.ad_networks import (
    APPLE,
    CHANNELS,
    GOOGLE,
    META,
    NETWORKS,
    REDDIT,
)

KEYWORD_OUTCOME = first_matching_label(
    {"Install": "installs > 0", "Taps only": "taps > 0"}, otherwise="No taps"
)

_TOTAL_EXPRS = {
    "impressions": "try_sum(impressions)",
    "clicks": "try_sum(clicks)",
    "spend": cast_money("sum(spend)"),
}


def paid_rows(
    keywords: DataFrame, google: DataFrame, meta: DataFrame, reddit: DataFrame
) -> DataFrame:
    """Normalize the four networks' stored tables to the paid row schema and union them."""
    tables = {
        APPLE.name: (
            keywords,
            "keyword AS item",
            "taps AS clicks",
            "spend",
            "installs",
        ),
        GOOGLE.name: (google, "campaign AS item", "clicks", "spend"),
        META.name: (meta, "campaign AS item", "clicks", "spend"),
        REDDIT.name: (reddit, "campaign_id AS item", "clicks", "spend_usd AS spend"),
    }
    return union_by_name(
        table.selectExpr(
            f"{literal(channel)} AS channel", "date", "impressions", *columns
        )
        for channel, (table, *columns) in tables.items()
    )


def daily_metrics(paid: DataFrame) -> DataFrame:
    """Aggregate totals per date and channel. Installs are null for channels that do not report them."""
    reports_installs = is_in(
        "channel", (n.name for n in NETWORKS if "installs" in n.columns)
    )
    totals = aliased_columns(
        **_TOTAL_EXPRS, installs=f"try_sum(IF({reports_installs}, installs, NULL))"
    )
    return paid.groupBy("date", "channel").agg(*totals)


def pivot_spend_by_channel(paid: DataFrame) -> DataFrame:
    """Return each row's ``date`` with its spend pivoted into one column per channel, without aggregating."""
    return paid.selectExpr(
        "date", *(f"IF(channel = '{name}', spend, 0) AS {name}" for name in CHANNELS)
    )


def spend_by_channel(paid: DataFrame) -> DataFrame:
    """Return each channel's total spend and its percentage of overall spend."""
    totals = aliased_columns(
        **{name: cast_money(f"coalesce(sum({name}), 0)") for name in CHANNELS}
    )
    rows = (
        {
            "channel": literal(name),
            "spend": name,
            "share_pct": ratio(f"100 * {name}", " + ".join(CHANNELS)),
        }
        for name in CHANNELS
    )
    return pivot_spend_by_channel(paid).agg(*totals).select(explode_rows(rows))


def campaign_efficiency(paid: DataFrame) -> DataFrame:
    """Aggregate each campaign across all dates and compute rates from the totals."""
    campaigns = paid.filter(f"channel != '{APPLE.name}'").groupBy(
        "channel", *aliased_columns(campaign="item")
    )
    return campaigns.agg(
        *aliased_columns(first_date="min(date)", last_date="max(date)", **_TOTAL_EXPRS)
    ).select(
        "*",
        *aliased_columns(
            click_rate=ratio("clicks", "impressions"),
            cost_per_click=ratio("spend", "clicks"),
            cost_per_thousand=ratio("1000 * spend", "impressions"),
        ),
    )


def keyword_efficiency(keywords: DataFrame) -> DataFrame:
    """Return each keyword's totals, rates and outcome across all dates in the keyword table."""
    counts = {name: f"try_sum({name})" for name in ("impressions", "taps", "installs")}
    totals = keywords.groupBy("keyword").agg(
        *aliased_columns(days="count(*)", **counts, spend=cast_money("sum(spend)"))
    )
    return totals.select(
        "*",
        *aliased_columns(
            tap_rate=ratio("taps", "impressions"),
            cost_per_tap=ratio("spend", "taps"),
            cost_per_install=ratio("spend", "installs"),
            outcome=KEYWORD_OUTCOME,
        ),
    )

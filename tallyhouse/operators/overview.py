"""Cross-channel reports aligned by date."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.numbers import cast_money, rounded_ratio
from tallyhouse.functions.sql import literal, aliased_columns, explode_rows
from tallyhouse.operators.rows import create_literal_df, union_by_name
from tallyhouse.sources.ad_networks import CHANNELS

# First day of the reporting week (Monday = 0).
TUESDAY = 1
# A user counts as retained once their first and last active dates are at least this many days apart.
RETAINED_AFTER_DAYS = 7


def sum_on_date_spine(
    spine_dfs: Sequence[DataFrame], other_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Sum every column of every input by ``date``, keeping only dates present in any of ``spine_dfs``.

    Missing values default to 0. The inputs are unioned and aggregated once instead of being joined,
    so each is scanned once and no metric is inflated by join fan-out.
    """
    unioned = union_by_name(
        [*(df.selectExpr("*", "true AS _on_spine") for df in spine_dfs), *other_dfs]
    )
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in unioned.columns
        if name not in ("date", "_on_spine")
    }
    daily_totals = unioned.groupBy("date").agg(
        *aliased_columns(_on_spine="bool_or(_on_spine)", **sum_exprs)
    )
    return daily_totals.filter("_on_spine").drop("_on_spine")


def _grand_totals(df: DataFrame) -> DataFrame:
    return df.agg(
        *aliased_columns(
            **{
                name: f"coalesce(sum({name}), 0)"
                for name in df.columns
                if name != "date"
            }
        )
    )


def daily_summary(
    store: DataFrame,
    channels: DataFrame,
    activity: DataFrame,
    meta: DataFrame,
    google: DataFrame,
) -> DataFrame:
    """Return store traffic, video reach, sessions and ad spend by ascending date, omitting spend-only dates."""
    store_metrics = (
        f"{name} AS store_{name}" for name in ("impressions", "page_views", "downloads")
    )
    video_metrics = (
        "views AS yt_views",
        "impressions AS yt_impressions",
        "ctr * impressions AS weighted_ctr",
    )
    daily_totals = sum_on_date_spine(
        [
            store.selectExpr("date", *store_metrics),
            channels.selectExpr("date", *video_metrics),
            activity.filter("sessions > 0").select("date", "sessions"),
        ],
        [
            meta.selectExpr("date", "spend AS meta_spend"),
            google.selectExpr("date", "spend AS google_spend"),
        ],
    )
    ctr = rounded_ratio("weighted_ctr", "yt_impressions", 6, 2)
    return daily_totals.selectExpr(
        *(
            "date",
            "store_impressions",
            "store_page_views",
            "store_downloads",
            "yt_views",
            "yt_impressions",
        ),
        f"coalesce({ctr}, 0BD) AS yt_ctr",
        "sessions",
        *(f"{cast_money(name)} AS {name}" for name in ("meta_spend", "google_spend")),
    ).orderBy("date")


def _with_organic_impressions(impressions: DataFrame) -> DataFrame:
    return impressions.selectExpr(
        "*", "greatest(impressions - paid_impressions, 0) AS organic_impressions"
    )


def paid_organic_daily(store: DataFrame, keywords: DataFrame) -> DataFrame:
    """Split daily store impressions into paid search and an organic remainder floored at 0."""
    paid = keywords.selectExpr("date", "impressions AS paid_impressions")
    return _with_organic_impressions(
        sum_on_date_spine([store.select("date", "impressions")], [paid])
    )


def paid_organic_total(store: DataFrame, keywords: DataFrame) -> DataFrame:
    """Split total store impressions into paid and organic. Flooring at 0 once may give a result unequal to the daily sum."""
    return _with_organic_impressions(
        _grand_totals(paid_organic_daily(store, keywords).drop("organic_impressions"))
    )


def download_attribution(
    store: DataFrame, keywords: DataFrame, video_installs: DataFrame
) -> DataFrame:
    """Attribute downloads on the dates in ``store`` to search ads, videos and an organic remainder floored at 0."""
    attributed_installs = [keywords.select("date", "installs"), video_installs]
    source_exprs = {
        "search_ads": "installs",
        "video": "video_installs",
        "organic": "greatest(downloads - installs - video_installs, 0)",
    }
    totals = _grand_totals(
        sum_on_date_spine([store.select("date", "downloads")], attributed_installs)
    )
    return totals.select(
        explode_rows(
            {"source": literal(name), "downloads": expr}
            for name, expr in source_exprs.items()
        )
    )


def weekly_rollup(
    store: DataFrame, activity: DataFrame, first_weekday: int = TUESDAY
) -> DataFrame:
    """Sum downloads and sessions by week for the dates in ``store``, including partial weeks."""
    daily_totals = sum_on_date_spine(
        [store.select("date", "downloads")], [activity.select("date", "sessions")]
    )
    return daily_totals.groupBy(
        *aliased_columns(
            week_start=f"date_sub(date, pmod(weekday(date) - {first_weekday}, 7))"
        )
    ).agg(
        *aliased_columns(
            first_date="min(date)",
            last_date="max(date)",
            days="count(*)",
            downloads="sum(downloads)",
            sessions="sum(sessions)",
        )
    )


def acquisition_funnel(
    paid: DataFrame, store: DataFrame, activity: DataFrame, users: DataFrame
) -> DataFrame:
    """Total six stages from ad impressions to retained users. Sources differ, so a stage may exceed the previous one."""
    daily_totals = sum_on_date_spine(
        [
            store.selectExpr(
                "date", "impressions AS store_impressions", "page_views", "downloads"
            )
        ],
        [activity.select("date", "sessions")],
    )
    ads = paid.selectExpr("impressions AS ad_impressions")
    retained = users.selectExpr(
        f"bigint(total_day_span >= {RETAINED_AFTER_DAYS}) AS active_day_7"
    )
    totals = _grand_totals(union_by_name([ads, daily_totals, retained]))
    stages = enumerate(totals.columns, start=1)
    return totals.select(
        explode_rows(
            {"stage_no": literal(i), "stage": literal(stage), "total": stage}
            for i, stage in stages
        )
    )


def compute_freshness(
    tables: Mapping[str, DataFrame], paid: DataFrame, target_date: date
) -> DataFrame:
    """Compute data freshness and date completeness for each named table and paid channel."""
    expected_sources = create_literal_df(
        paid.sparkSession,
        {"source": "string"},
        [[name] for name in (*tables, *CHANNELS)],
    )
    table_dates = [
        table.selectExpr(f"{literal(name)} AS source", "date")
        for name, table in tables.items()
    ]
    return (
        union_by_name(
            [
                *table_dates,
                paid.selectExpr("channel AS source", "date"),
                expected_sources,
            ]
        )
        .groupBy("source")
        .agg(
            *aliased_columns(
                first_date="min(date)",
                last_date="max(date)",
                days_present="count(DISTINCT date)",
                days_missing="datediff(max(date), min(date)) + 1 - count(DISTINCT date)",
                days_behind=f"bigint(datediff({literal(target_date)}, max(date)))",
            )
        )
    )

"""Metrics and labels for the dashboard's chart and leaderboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import rounded_ratio
from tallyhouse.functions.sql import first_matching_label, aliased_columns
from tallyhouse.functions.text import format_day, format_money
from tallyhouse.functions.times import to_utc_date
from tallyhouse.operators.overview import sum_on_date_spine
from tallyhouse.operators.paid import KEYWORD_OUTCOME
from tallyhouse.operators.rows import top_k_per_group

# Store impressions are divided by this to share an axis with the other series.
IMPRESSIONS_PER_UNIT = 50
CHARTED_KEYWORDS = 10
# Minimum click-through rate (CTR), in percent, for each tier above "low".
CTR_TIERS = {"high": 5, "medium": 2}


def ctr_tier(ctr_percent: str) -> str:
    """Build a SQL expression that maps a CTR to its tier. A null CTR maps to ``low``."""
    return first_matching_label(
        {
            tier: f"{ctr_percent} >= {threshold}"
            for tier, threshold in CTR_TIERS.items()
        },
        otherwise="low",
    )


def build_chart_series(
    store: DataFrame, activity: DataFrame, video_views: DataFrame
) -> DataFrame:
    """Align app activity and video views to the dates in ``store``, adding labels and the latest date.

    The unpartitioned window for the latest date only processes one row per charted day.
    """
    daily_totals = sum_on_date_spine(
        [store.select("date", "impressions", "page_views", "downloads")],
        [activity, video_views],
    )
    return daily_totals.selectExpr(
        "date",
        f"{format_day('date')} AS label",
        "impressions",
        f"{rounded_ratio('impressions', str(IMPRESSIONS_PER_UNIT), 18, 1)} AS impressions_scaled",
        *("page_views", "downloads", "sessions", "active_devices", "video_views"),
        "max(date) OVER () AS last_updated",
    )


def rank_keyword_days(
    top_keywords: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Rank and label daily keyword rows. ``top_keywords`` must already be limited to the leaderboard size."""
    ranked = top_keywords.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order_by))
    )
    return ranked.selectExpr("*", "max(impressions) OVER () AS most").select(
        *("rank", "date", "keyword", "impressions", "taps", "installs"),
        *aliased_columns(
            outcome=KEYWORD_OUTCOME,
            pct_of_max=rounded_ratio("impressions * 100BD", "most", 6, 1),
            spend_label=format_money("spend"),
            cpt_label=format_money("cpt"),
            in_chart=f"rank <= {CHARTED_KEYWORDS}",
        ),
    )


def get_top_videos(
    catalog: DataFrame, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return each channel's top ``k`` catalog videos by ``order_by``, with CTR tier and publish date label."""
    return top_k_per_group(catalog, ["channel_id"], order_by, k).select(
        *("channel_id", "rank", "video_id", "title", "views", "impressions", "ctr"),
        *aliased_columns(
            ctr_tier=ctr_tier("ctr"),
            published_label=format_day(to_utc_date("published_at")),
        ),
    )

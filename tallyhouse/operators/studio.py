"""Parse and deduplicate manually uploaded CSV exports from the video studio."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import (
    first_matching_label,
    literal,
    aliased_columns,
    is_in,
)
from tallyhouse.operators.dashboard import ctr_tier
from tallyhouse.operators.rows import latest_per_key, filter_without_pushdown
from tallyhouse.sources.delimited import parse_csv_records
from tallyhouse.warehouse.catalog import STUDIO_CHART, STUDIO_TOTALS, STUDIO_VIDEO_STATS
from tallyhouse.warehouse.spec import TableSpec
from tallyhouse.warehouse.validation import (
    OVERFLOW,
    filter_valid_rows,
    coerce_columns,
    conform_to_schema,
)

TOTALS_FILE = "Totals.csv"
CHART_FILE = "Chart data.csv"
TABLE_FILE = "Table data.csv"

# Placeholder ID for a table export's total row when its ID is blank, and all IDs that identify a total row.
BLANK_TOTAL_ID = "_TOTAL_"
TOTAL_IDS = (BLANK_TOTAL_ID, "Total")

# Column-to-header mapping for each export.
_VIDEO_HEADERS = {
    "video_id": "Content",
    "video_title": "Video title",
    "publish_time": "Video publish time",
    "duration_seconds": "Duration",
    "engaged_views": "Engaged views",
}
HEADERS = {
    TOTALS_FILE: {"period": "Date", "engaged_views": "Engaged views"},
    CHART_FILE: {"period": "Date", **_VIDEO_HEADERS},
    TABLE_FILE: {
        **_VIDEO_HEADERS,
        "avg_view_duration": "Average view duration",
        "avg_pct_viewed": "Average percentage viewed (%)",
        "stayed_to_watch_pct": "Stayed to watch (%)",
        "unique_viewers": "Unique viewers",
        "avg_views_per_viewer": "Average views per viewer",
        "new_viewers": "New viewers",
        "returning_viewers": "Returning viewers",
        "casual_viewers": "Casual viewers",
        "regular_viewers": "Regular viewers",
        "subs_gained": "Subscribers gained",
        "likes": "Likes",
        "dislikes": "Dislikes",
        "likes_vs_dislikes_pct": "Likes (vs dislikes) (%)",
        "shares": "Shares",
        "comments_added": "Comments added",
        "playlist_watch_time_hrs": "Playlist watch time (hours)",
        "views_from_playlist": "Views from playlist",
        "post_subscribers": "Post subscribers",
        "views": "Views",
        "watch_time_hours": "Watch time (hours)",
        "subscribers": "Subscribers",
        "impressions": "Impressions",
        "impressions_ctr_pct": "Impressions click-through rate (%)",
    },
}

_UPLOAD_ORDER = ("fetched_at", "file_id", "record_no")


def _parse_records(files: DataFrame, file_name: str) -> DataFrame:
    uploads = files.filter(f"file_name = {literal(file_name)}")
    return parse_csv_records(
        uploads, ["channel_id", "fetched_at", "file_id"], HEADERS[file_name]
    )


def _get_latest_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    versions = records.selectExpr(*spec.columns, *_UPLOAD_ORDER)
    return latest_per_key(versions, spec.key, _UPLOAD_ORDER).drop("record_no")


def studio_totals(files: DataFrame) -> DataFrame:
    """Return the latest engaged views per channel and period. Records without a period are dropped."""
    records = filter_without_pushdown(
        _parse_records(files, TOTALS_FILE), "period IS NOT NULL"
    )
    return _get_latest_records(
        coerce_columns(records, STUDIO_TOTALS.fields), STUDIO_TOTALS
    )


def studio_chart(files: DataFrame) -> DataFrame:
    """Return the latest record per channel, period and video. Records without a video ID are dropped."""
    records = filter_without_pushdown(
        _parse_records(files, CHART_FILE), "video_id IS NOT NULL"
    ).fillna({"period": ""})
    return _get_latest_records(
        coerce_columns(records, STUDIO_CHART.fields), STUDIO_CHART
    )


def video_stat_records(files: DataFrame) -> DataFrame:
    """Parse table exports into typed records. Malformed values become null; an overflow rejects the record."""
    records = _parse_records(files, TABLE_FILE).fillna({"video_id": BLANK_TOTAL_ID})
    return conform_to_schema(
        records.withColumnRenamed("row", "payload"),
        STUDIO_VIDEO_STATS.fields,
        refuse=[OVERFLOW],
    )


def studio_video_stats(records: DataFrame) -> DataFrame:
    """Return the latest valid :func:`video_stat_records` row per channel and video, preserving nulls."""
    return _get_latest_records(filter_valid_rows(records), STUDIO_VIDEO_STATS)


def video_ctr_tiers(video_stats: DataFrame) -> DataFrame:
    """Aggregate video count, views and impressions by channel and CTR tier, excluding the exports' total rows."""
    return (
        filter_without_pushdown(video_stats, f"NOT {is_in('video_id', TOTAL_IDS)}")
        .groupBy(
            "channel_id", *aliased_columns(ctr_tier=ctr_tier("impressions_ctr_pct"))
        )
        .agg(
            *aliased_columns(
                videos="count(*)",
                views="coalesce(sum(views), 0)",
                impressions="coalesce(sum(impressions), 0)",
            )
        )
    )


def reconcile_exports(totals: DataFrame, chart: DataFrame) -> DataFrame:
    """Compare each channel's exported total for a period with the sum of its videos in the chart export."""
    join_keys = ["channel_id", "period"]
    chart_totals = chart.groupBy(*join_keys).agg(
        *aliased_columns(chart_views="sum(engaged_views)", videos="count(*)")
    )
    status = first_matching_label(
        {
            "no_total": "total_views IS NULL",
            "no_chart": "chart_views IS NULL",
            "equal": "total_views = chart_views",
        },
        otherwise="different",
    )
    joined = totals.selectExpr(*join_keys, "engaged_views AS total_views").join(
        chart_totals, join_keys, "full"
    )
    return joined.select(
        *join_keys,
        "total_views",
        "chart_views",
        *aliased_columns(
            videos="coalesce(videos, 0)",
            difference="total_views - chart_views",
            status=status,
        ),
    )

"""Snapshots of short-video accounts and their videos. All counters are lifetime totals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.text import first_non_empty
from tallyhouse.operators.rows import latest_per_key
from tallyhouse.operators.social import CAPTION_LENGTH
from tallyhouse.sources.json_pages import read_json_pages, parse_valid_responses
from tallyhouse.warehouse.catalog import SHORT_VIDEO_ACCOUNTS, SHORT_VIDEO_INSIGHTS
from tallyhouse.warehouse.validation import coerce_columns

TIKTOK = "tiktok"

# Output column names mapped to the platform's counter names.
ACCOUNT_COUNTERS = {
    "followers": "follower_count",
    "total_likes": "likes_count",
    "video_count": "video_count",
}
VIDEO_COUNTERS = {
    "views": "view_count",
    "likes": "like_count",
    "comments": "comment_count",
    "shares": "share_count",
    "play_count": "play_count",
}
DELTA_COUNTERS = ("views", "likes", "comments", "shares")

_RESPONSE_ORDER = ("fetched_at", "response_id")
_RECORD_ORDER = (*_RESPONSE_ORDER, "record_no")


def account_snapshot(pages: DataFrame) -> DataFrame:
    """Return one row per account and snapshot date, from the latest valid profile response."""
    profile_schema = ", ".join(
        f"{counter}: string" for counter in ACCOUNT_COUNTERS.values()
    )
    profiles = parse_valid_responses(
        pages.filter("endpoint = 'profile'"), "'data.user'", f"struct<{profile_schema}>"
    )
    counter_exprs = (
        f"content.{counter} AS {name}" for name, counter in ACCOUNT_COUNTERS.items()
    )
    raw_snapshots = profiles.selectExpr(
        "account_id", "snapshot_date AS date", *counter_exprs, *_RESPONSE_ORDER
    )
    latest = latest_per_key(
        raw_snapshots, SHORT_VIDEO_ACCOUNTS.key, _RESPONSE_ORDER
    ).drop(*_RESPONSE_ORDER)
    return coerce_columns(latest, SHORT_VIDEO_ACCOUNTS.fields)


def parse_video_records(pages: DataFrame) -> DataFrame:
    """Parse valid video listings into one row per ``record``."""
    counter_fields = ", ".join(
        f"{counter}: string" for counter in VIDEO_COUNTERS.values()
    )
    record_schema = (
        "id: string, title: string, video_description: string, create_time: string"
    )
    record_schema += f", {counter_fields}, statistics: struct<{counter_fields}>"
    records = read_json_pages(
        pages.filter("endpoint = 'videos'"), "'data.videos'", record_schema
    )
    return records.filter("record IS NOT NULL")


def short_video_snapshot(pages: DataFrame) -> DataFrame:
    """Return one row per video and snapshot date. Counters use ``statistics``, falling back to top-level fields."""
    raw_snapshots = parse_video_records(pages).selectExpr(
        "coalesce(record.id, '') AS video_id",
        "snapshot_date AS date",
        "account_id",
        f"left({first_non_empty('record.title', 'record.video_description')}, {CAPTION_LENGTH}) AS title",
        *(
            f"coalesce(record.statistics.{c}, record.{c}) AS {name}"
            for name, c in VIDEO_COUNTERS.items()
        ),
        *_RECORD_ORDER,
    )
    latest = latest_per_key(
        raw_snapshots, SHORT_VIDEO_INSIGHTS.key, _RECORD_ORDER
    ).drop(*_RECORD_ORDER)
    return coerce_columns(latest, SHORT_VIDEO_INSIGHTS.fields)


def snapshot_gains(snapshots: DataFrame) -> DataFrame:
    """Compute each video's counter deltas since its previous snapshot. Unlike snapshots, deltas are additive.

    A video has at most one row per day, so its window partition stays small.
    """
    video_window = "OVER (PARTITION BY video_id ORDER BY date)"
    deltas = snapshots.filter("video_id != ''").selectExpr(
        "video_id",
        "date",
        f"lag(date) {video_window} AS previous_date",
        *(
            f"{name} - lag({name}) {video_window} AS {name}_gained"
            for name in DELTA_COUNTERS
        ),
    )
    return deltas.filter("previous_date IS NOT NULL")

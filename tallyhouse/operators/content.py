"""Organic content reports for the three social platforms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.sql import literal, aliased_columns
from tallyhouse.functions.times import epoch_timestamp, offset_timestamp
from tallyhouse.operators.medians import aggregate_with_median
from tallyhouse.operators.rows import (
    latest_per_key,
    top_k_per_group,
    filter_without_pushdown,
)
from tallyhouse.operators.short_video import TIKTOK, parse_video_records

RECENT_POSTS = 50
RECENT_SHORT_VIDEOS = 60


def recent_posts(
    posts: DataFrame,
    short_video_pages: DataFrame,
    k: int = RECENT_POSTS,
    k_short_videos: int = RECENT_SHORT_VIDEOS,
) -> DataFrame:
    """Return each account's most recent posts, ranked by the creation time in each post's latest record."""
    account_key = ["platform", "account_id"]
    order_by = ["fetched_at", "record_id", "record_no"]
    parsed_posts = posts.select(
        *account_key,
        "post_id",
        "fetched_at",
        "record_id",
        *aliased_columns(record_no="0", created_at=offset_timestamp("created_time")),
    )
    short_videos = parse_video_records(short_video_pages).select(
        "account_id",
        "fetched_at",
        "record_no",
        *aliased_columns(
            platform=literal(TIKTOK),
            post_id="record.id",
            record_id="response_id",
            created_at=epoch_timestamp("record.create_time"),
        ),
    )
    valid_posts = filter_without_pushdown(
        parsed_posts.unionByName(short_videos),
        "post_id != '' AND created_at IS NOT NULL",
    )
    latest = latest_per_key(valid_posts, [*account_key, "post_id"], order_by)
    return (
        top_k_per_group(
            latest,
            account_key,
            [F.desc("created_at"), "post_id"],
            max(k, k_short_videos),
        )
        .filter(f"rank <= IF(platform = {literal(TIKTOK)}, {k_short_videos}, {k})")
        .select(*account_key, "rank", "post_id", "created_at")
    )


def engagement_by_type(
    post_insights: DataFrame, short_video_insights: DataFrame
) -> DataFrame:
    """Aggregate posts, impressions and engagement by platform and post type, using each short video's latest snapshot."""
    group_cols = ["platform", "post_type"]
    snapshots = short_video_insights.filter("video_id != ''").selectExpr(
        "video_id",
        "date",
        "views AS impressions",
        "likes + comments + shares AS engagement",
    )
    short_videos = latest_per_key(snapshots, ["video_id"], ["date"]).select(
        *aliased_columns(platform=literal(TIKTOK), post_type="'video'"),
        "impressions",
        "engagement",
    )
    posts = post_insights.select(*group_cols, "impressions", "engagement").unionByName(
        short_videos
    )
    return aggregate_with_median(
        posts, group_cols, "engagement", ["impressions", "engagement"]
    ).select(
        *group_cols,
        *aliased_columns(posts="row_count"),
        "impressions",
        "engagement",
        *aliased_columns(
            engagement_rate=ratio("engagement", "impressions"),
            median_engagement="median",
        ),
    )

"""Queries for social pages, posts, media items and short videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import content, short_video, social
from tallyhouse.plans import loads
from tallyhouse.queries.sample import LATEST_NIGHTLY_RUN, build_batch, loaded, read


def page_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each page's daily reach, impressions, engaged users and views."""
    return loaded(spark, data_dir, loads.page_daily)


def post_insights_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load posts and media items from both platforms, with their metrics, into one table."""
    return loaded(spark, data_dir, loads.post_insights)


def page_post_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page post with its type and its metrics pivoted into columns."""
    posts = read(spark, data_dir, "social_posts")
    insights = read(spark, data_dir, "social_insights")
    return social.page_post_insights(
        posts, insights, LATEST_NIGHTLY_RUN.lookback_days
    ).drop(*social.LISTING_ORDER)


def media_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each media item with its metrics pivoted into columns, falling back to the listing's counts."""
    posts = read(spark, data_dir, "social_posts")
    insights = read(spark, data_dir, "social_insights")
    return social.media_insights(
        posts, insights, LATEST_NIGHTLY_RUN.lookback_days
    ).drop(*social.LISTING_ORDER)


def short_video_accounts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dated snapshot of each short-video account's follower, like and video counts."""
    return loaded(spark, data_dir, loads.short_video_accounts)


def short_video_insights_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dated snapshot of each short video's lifetime counters."""
    return loaded(spark, data_dir, loads.short_video_insights)


def short_video_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each short video's metric deltas between consecutive snapshots."""
    return short_video.snapshot_gains(
        build_batch(spark, data_dir, loads.short_video_insights)
    )


def recent_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest 50 page posts, 50 media items or 60 short videos."""
    return content.recent_posts(
        read(spark, data_dir, "social_posts"),
        read(spark, data_dir, "short_video_pages"),
    )


def post_engagement_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post counts, impressions and engagement (total, rate and median) by platform and post type."""
    return content.engagement_by_type(
        build_batch(spark, data_dir, loads.post_insights),
        build_batch(spark, data_dir, loads.short_video_insights),
    )

"""Video queries over channel reports, studio exports and playback events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import playbacks, studio
from tallyhouse.plans import loads
from tallyhouse.queries.sample import LATEST_NIGHTLY_RUN, build_batch, loaded, read
from tallyhouse.settings import DateRange


def channel_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily channel metrics from overlapping reports, including thumbnail impressions and click-through rate."""
    return loaded(spark, data_dir, loads.channel_daily)


def video_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every video that has ranked in a channel's top 20, with its title and publish time."""
    return loaded(spark, data_dir, loads.video_catalog)


def video_snapshots_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trailing-window totals of each channel's top 50 videos as dated snapshots."""
    return loaded(spark, data_dir, loads.video_snapshots)


def studio_totals_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load studio totals exports, keyed by channel and period."""
    return loaded(spark, data_dir, loads.studio_totals)


def studio_chart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load studio chart exports, keyed by channel, period and video."""
    return loaded(spark, data_dir, loads.studio_chart)


def studio_video_stats_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 28-column studio table exports, keyed by channel and video, leaving unknown values null."""
    return loaded(spark, data_dir, loads.studio_video_stats)


def studio_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each channel's exported period totals against the sum of its chart rows."""
    totals, chart = (
        build_batch(spark, data_dir, load)
        for load in (loads.studio_totals, loads.studio_chart)
    )
    return studio.reconcile_exports(totals, chart)


def video_ctr_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate video counts, views and impressions by channel and thumbnail click-through rate tier."""
    return studio.video_ctr_tiers(
        build_batch(spark, data_dir, loads.studio_video_stats)
    )


def video_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each video's views, reactions, watch time and average percentage viewed over the trailing 30 days."""
    date_range = DateRange.trailing(LATEST_NIGHTLY_RUN.target_date, 30)
    return playbacks.video_window_totals(
        read(spark, data_dir, "video_playbacks"), date_range
    )


def audience_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each video's playbacks retained at the start, 30 seconds, 60 seconds and the end."""
    return playbacks.audience_retention(read(spark, data_dir, "video_playbacks"))


def audience_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count playbacks by viewer age band."""
    return playbacks.audience_age_bands(read(spark, data_dir, "video_playbacks"))


def approx_watch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of seconds watched per video."""
    return playbacks.watch_time_quantiles(read(spark, data_dir, "video_playbacks"))

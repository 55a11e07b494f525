"""Streaming queries. Each replays its full input in batches, stopping and restarting the job after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries.sample import LATEST_NIGHTLY_RUN, create_warehouse
from tallyhouse.sources.landing import Landing
from tallyhouse.streaming import ads, events, journey, store
from tallyhouse.streaming.stream import StreamingJob
from tallyhouse.warehouse.spec import CREATED_AT


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily events and exact distinct users, accepting rows that arrive up to 30 days late."""
    return _replay_stream(spark, data_dir, events.event_counts).drop("batch_id")


def stream_user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each non-test user's activity and funnel stage from all intraday events."""
    return _replay_stream(spark, data_dir, events.user_behavior).select(
        *(
            "user_pseudo_id",
            "first_seen_date",
            "last_seen_date",
            "days_actually_active",
            "total_events",
        ),
        *("unique_features_used", "total_sessions", "journey_stage"),
    )


def stream_user_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest journey stage and status from out-of-order records."""
    return _replay_stream(spark, data_dir, journey.user_journey)


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals per paid channel, overwriting earlier values when a day is restated."""
    return _replay_stream(spark, data_dir, ads.daily_metrics)


def stream_store_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily app store table from report segments that arrive in any order."""
    return _replay_stream(spark, data_dir, store.store_daily)


def _replay_stream(spark: SparkSession, data_dir: str, job: StreamingJob) -> DataFrame:
    warehouse = create_warehouse(spark)
    job.replay(Landing(spark, data_dir), warehouse, LATEST_NIGHTLY_RUN)
    return warehouse[job.spec].read().drop(CREATED_AT)

"""Event log queries: daily counts, nightly loads, re-runs and data quality checks."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import events, sketches
from tallyhouse.plans import loads
from tallyhouse.plans.backfill import backfill_event_counts, store_provisional_counts
from tallyhouse.queries.sample import (
    LATEST_NIGHTLY_RUN,
    read_final_events,
    loaded,
    create_warehouse,
    read,
)
from tallyhouse.session import new_scratch_path
from tallyhouse.settings import DateRange
from tallyhouse.sources.event_shards import (
    FINAL,
    read_event_shards,
    shards,
    write_event_shards,
)
from tallyhouse.sources.landing import Landing
from tallyhouse.warehouse.catalog import EVENT_COUNTS
from tallyhouse.warehouse.spec import CREATED_AT


def event_counts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load event and distinct user counts by date and event name for the trailing 30 days."""
    return loaded(spark, data_dir, loads.event_counts)


def event_counts_single_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load event counts with a one-day lookback, which reads the latest available shard."""
    return loaded(
        spark,
        data_dir,
        loads.event_counts,
        replace(LATEST_NIGHTLY_RUN, lookback_days=1),
    )


def event_counts_rolling_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts after three nightly runs, each reading only the data landed before it started."""
    landing = Landing(spark, data_dir)
    warehouse = create_warehouse(spark)
    for target_date in (
        date(2025, 3, 31),
        date(2025, 4, 15),
        LATEST_NIGHTLY_RUN.target_date,
    ):
        loads.event_counts(
            landing, warehouse, LATEST_NIGHTLY_RUN.as_scheduled(target_date)
        )
    return warehouse[EVENT_COUNTS].read()


def event_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 90 days of final counts over provisional ones, stopping after the first chunk and then resuming."""
    landing = Landing(spark, data_dir)
    warehouse = create_warehouse(spark)
    run = replace(LATEST_NIGHTLY_RUN, lookback_days=90)
    store_provisional_counts(landing, warehouse, run)
    backfill_event_counts(landing, warehouse, run, max_chunks=1)
    backfill_event_counts(landing, warehouse, run, resume=True)
    return warehouse[EVENT_COUNTS].read().drop(CREATED_AT)


def user_properties_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the top 1,000 (date, property, value) groups by user count for the trailing 30 days."""
    return loaded(spark, data_dir, loads.user_properties)


def user_properties_single_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-run 13 April only, loading the top 500 property groups from the latest shard on or before that date."""
    run = replace(LATEST_NIGHTLY_RUN, target_date=date(2025, 4, 13), lookback_days=1)
    return loaded(spark, data_dir, loads.user_properties, run)


def user_property_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users by date, property and value over the full history, without a row limit."""
    return events.user_property_counts(read_final_events(spark, data_dir))


def session_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily events and distinct users for the five standard session events over the full history."""
    return events.session_event_counts(read_final_events(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions and active devices per day over the full history."""
    return events.daily_activity(read_final_events(spark, data_dir))


def approx_event_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event counts with approximate distinct users, for audiences too large to count exactly."""
    return sketches.approx_event_users(read_final_events(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: devices that account for more than 0.2% of all final events."""
    return sketches.heavy_users(read_final_events(spark, data_dir))


def excluded_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much traffic the test-traffic filter excludes, by shard and reason."""
    return events.excluded_traffic(
        read(spark, data_dir, "app_events"), LATEST_NIGHTLY_RUN.exclusions
    )


def intraday_final_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the events in each day's intraday and final shards."""
    return events.reconcile_shards(read(spark, data_dir, "app_events"))


def event_landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of final rows covered by each nightly lookback window length."""
    return events.landing_delays(read_final_events(spark, data_dir))


def event_shard_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the event log partitioned by shard, re-export the latest final shard, and summarise the archive."""
    events_df = read(spark, data_dir, "app_events")
    archive_path = new_scratch_path(spark, "event-archive")
    write_event_shards(events_df, archive_path)
    if latest_date := shards(events_df, FINAL).selectExpr("max(shard_date)").first()[0]:
        write_event_shards(
            shards(events_df, FINAL, DateRange(latest_date, latest_date)), archive_path
        )
    return events.summarise_shards(read_event_shards(spark, archive_path))

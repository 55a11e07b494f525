"""User journey queries based on backend records."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal, aliased_columns
from tallyhouse.operators import journey
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans import loads
from tallyhouse.queries.sample import LATEST_NIGHTLY_RUN, loaded, create_warehouse, read
from tallyhouse.session import checkpoint_df
from tallyhouse.settings import DateRange
from tallyhouse.sources.landing import Landing
from tallyhouse.warehouse.catalog import USER_JOURNEY

# Fetch date ranges for the journey table's initial load and the incremental batches that follow.
HISTORY_RANGE = DateRange(end=date(2025, 4, 27))
INCREMENTAL_BATCHES = (
    *(DateRange.trailing(date(2025, 4, day), 1) for day in (28, 29, 30)),
    DateRange(date(2025, 5, 1)),
)


def user_journey_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each user's latest record as a flattened row, quarantining records without a user ID."""
    return loaded(spark, data_dir, loads.user_journey)


def user_key_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert four incremental batches into the loaded journey table, looking up each batch's users before and after."""
    warehouse, changes = create_warehouse(spark), []
    table = warehouse[USER_JOURNEY]
    records = read(spark, data_dir, "journey_records")

    def load_batch(fetch_range: DateRange) -> None:
        loads.user_journey(
            Landing(spark, data_dir, fetch_range.end),
            warehouse,
            replace(LATEST_NIGHTLY_RUN, report_days=fetch_range),
        )

    load_batch(HISTORY_RANGE)
    for batch_no, fetch_range in enumerate(INCREMENTAL_BATCHES, 1):
        user_ids = checkpoint_df(
            records.filter(fetch_range.covers_time("fetched_at"))
            .select("user_id")
            .distinct()
        )
        before_df = table.lookup(user_ids).alias("before")
        load_batch(fetch_range)
        change_columns = aliased_columns(
            was_stored="before.user_id IS NOT NULL",
            stage_before="before.journey_stage",
            logs_before="before.total_logs",
            stage_after="after.journey_stage",
            logs_after="after.total_logs",
            updated_at="after.updated_at",
        )
        joined_df = (
            table.lookup(user_ids).alias("after").join(before_df, "user_id", "left")
        )
        changes.append(
            joined_df.select(
                *aliased_columns(batch_no=literal(batch_no)), "user_id", *change_columns
            )
        )
    return union_by_name(changes)


def journey_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's inconsistently formatted time strings into timestamps."""
    return journey.get_record_timestamps(read(spark, data_dir, "journey_records"))


def journey_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the total log count, journey stage, tenure and status of each record."""
    return journey.get_record_stages(read(spark, data_dir, "journey_records")).drop(
        "fetched_at"
    )


def journey_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise users' journey stage transitions between consecutive fetches."""
    return journey.stage_transitions(read(spark, data_dir, "journey_records"))

"""Live event counts and user profiles.

Neither stream has a watermark: files may arrive in any order, and a watermark would make the result depend
on that order. State is kept in warehouse tables instead of Spark's state store, and each micro-batch reads
only the buckets that contain its keys.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import aliased_columns
from tallyhouse.operators import behavior
from tallyhouse.operators.events import (
    USER_ID_COLUMN,
    exclude_traffic,
    required_lookback,
    with_valid_date,
)
from tallyhouse.operators.rows import union_by_name
from tallyhouse.session import run_in_parallel, staged
from tallyhouse.settings import Run
from tallyhouse.sources.event_shards import FINAL, INTRADAY, shards
from tallyhouse.streaming.stream import MicroBatch, StreamingJob
from tallyhouse.warehouse.catalog import EVENT_COUNTS, USER_BEHAVIOR
from tallyhouse.warehouse.spec import TableSpec, required

# State for exact distinct counts: the users counted for each date and event, and the batch that first counted them.
COUNTED_USERS = TableSpec(
    "live_event_users",
    key=("date", "event_name", USER_ID_COLUMN),
    dated_by="date",
    insert_only=True,
    fields=(
        *required("date", "date"),
        *required("string", "event_name", USER_ID_COLUMN),
        *required("bigint", "batch_id"),
    ),
)
# ``batch_id`` is the last batch applied to the row.
LIVE_EVENT_COUNTS = replace(
    EVENT_COUNTS,
    name="live_event_counts",
    fields=(*EVENT_COUNTS.fields, *required("bigint", "batch_id")),
)

LIVE_USER_EVENT_COUNTS = TableSpec(
    "live_user_events",
    key=(USER_ID_COLUMN, "event_name"),
    bucketed_by=(USER_ID_COLUMN,),
    fields=(
        *required("string", USER_ID_COLUMN, "event_name"),
        *required("bigint", "events"),
        *required("array<date>", "days"),
        *required(
            "struct<event_timestamp:bigint,city:string,region:string,country:string>",
            "latest",
        ),
        *required("bigint", "batch_id"),
    ),
)
LIVE_USER_BEHAVIOR = TableSpec(
    "live_user_behavior",
    USER_BEHAVIOR.key,
    tuple(field for field in USER_BEHAVIOR.fields if field.name != "current_status"),
)


def timely_events(events: DataFrame, run: Run) -> DataFrame:
    """Return final-shard events that landed before the last nightly run whose lookback window covers their shard."""
    final_df = shards(events, FINAL)
    if run.lookback_days is not None:
        final_df = final_df.filter(f"{required_lookback()} <= {run.lookback_days}")
    return final_df.select("event_date", "event_name", USER_ID_COLUMN)


def real_intraday_events(events: DataFrame, run: Run) -> DataFrame:
    """Return intraday events, excluding test traffic."""
    filtered_df = exclude_traffic(shards(events, INTRADAY), run.exclusions)
    return filtered_df.select(USER_ID_COLUMN, "event_name", "event_timestamp", "geo")


def _update_event_counts(batch: MicroBatch) -> None:
    """Increment the daily counts with the batch's events and previously uncounted users.

    The batch's users are looked up once, and new ones are appended. A retry is idempotent even if either table
    already contains the batch: users stored with this batch ID still count as new, and counts that already include
    the batch are not incremented.
    """
    spark = batch.warehouse.spark
    users_table = batch.warehouse[COUNTED_USERS]
    batch_id_cols = aliased_columns(batch_id=f"{batch.id}L")
    per_user_df = batch.rows.groupBy("event_date", "event_name", USER_ID_COLUMN).agg(
        *aliased_columns(event_count="count(*)")
    )
    with staged(spark, with_valid_date(per_user_df)) as counts_df:
        with staged(
            spark, users_table.with_stored(counts_df, first_batch="batch_id")
        ) as joined_df:
            new_users_df = joined_df.filter(
                f"{USER_ID_COLUMN} IS NOT NULL AND first_batch IS NULL"
            ).select(*COUNTED_USERS.key, *batch_id_cols)
            is_new = f"{USER_ID_COLUMN} IS NOT NULL AND coalesce(first_batch = {batch.id}, true)"
            agg_exprs = {
                "event_count": "sum(event_count)",
                "unique_users": f"count_if({is_new})",
            }
            increments_df = joined_df.groupBy(*LIVE_EVENT_COUNTS.key).agg(
                *aliased_columns(**agg_exprs), *batch_id_cols
            )
            writes = [
                lambda: users_table.append(new_users_df, batch.started_at),
                lambda: batch.upsert(
                    LIVE_EVENT_COUNTS,
                    increments_df,
                    newer_by=["batch_id"],
                    added=agg_exprs,
                ),
            ]
            run_in_parallel(spark, writes)


def _update_user_profiles(batch: MicroBatch) -> None:
    """Add the batch to its users' event aggregates, unless already applied, and rebuild their profiles from the totals."""
    spark = batch.warehouse.spark
    agg_exprs = aliased_columns(
        events=f"coalesce(max(IF(batch_id >= {batch.id}, events, NULL)), sum(events))",
        days="array_distinct(flatten(collect_list(days)))",
        latest="max(latest)",
        batch_id=f"max(coalesce(batch_id, {batch.id}))",
    )
    with staged(spark, behavior.aggregate_user_events(batch.rows)) as increments_df:
        existing_df = batch.warehouse[LIVE_USER_EVENT_COUNTS].lookup(
            increments_df.select(USER_ID_COLUMN).distinct()
        )
        with staged(
            spark,
            union_by_name([existing_df, increments_df])
            .groupBy(*LIVE_USER_EVENT_COUNTS.key)
            .agg(*agg_exprs),
        ) as totals_df:
            profiles_df = behavior.build_user_profiles(
                totals_df, behavior.event_counters_for_pattern(batch.run.event_pattern)
            )
            writes = [
                lambda: batch.upsert(
                    LIVE_USER_EVENT_COUNTS, totals_df.filter(f"batch_id = {batch.id}")
                ),
                lambda: batch.upsert(
                    LIVE_USER_BEHAVIOR, behavior.with_funnel_stage(profiles_df)
                ),
            ]
            run_in_parallel(spark, writes)


event_counts = StreamingJob(
    "app_events", LIVE_EVENT_COUNTS, _update_event_counts, timely_events
)
user_behavior = StreamingJob(
    "app_events", LIVE_USER_BEHAVIOR, _update_user_profiles, real_intraday_events
)

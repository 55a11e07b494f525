"""Read and write the in-app event log. A shard is one day's export, either provisional (intraday) or final."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal, aliased_columns, is_in
from tallyhouse.settings import ALL_DAYS, DateRange
from tallyhouse.sources.schemas import SCHEMAS

FINAL = "final"
INTRADAY = "intraday"
SHARD_COLUMNS = ("shard_kind", "shard_date")


def shards(events: DataFrame, kind: str, date_range: DateRange = ALL_DAYS) -> DataFrame:
    """Filter events by shard kind and date range. When reading an archive, other partitions are pruned."""
    return events.filter(
        f"shard_kind = {literal(kind)} AND {date_range.covers('shard_date')}"
    )


def select_latest_shard(
    events: DataFrame, target_date: date, search_days: int = 30
) -> DataFrame:
    """Return events from the latest shard at most ``search_days`` before the target, preferring final to intraday.

    The shard is first identified with a single-row aggregate so that the subsequent scan is pruned to it.
    """
    date_filter = DateRange.trailing(target_date, search_days + 1).covers("shard_date")
    latest = (
        events.filter(f"{date_filter} AND {is_in('shard_kind', (FINAL, INTRADAY))}")
        .agg(
            *aliased_columns(
                day="max(shard_date)",
                final_day=f"max(IF(shard_kind = '{FINAL}', shard_date, NULL))",
            )
        )
        .first()
    )
    if latest.day is None:
        return events.limit(0)
    kind = FINAL if latest.final_day == latest.day else INTRADAY
    return shards(events, kind, DateRange(latest.day, latest.day))


def write_event_shards(events: DataFrame, archive_path: str) -> None:
    """Write each complete shard as a partition, overwriting only the partitions present in ``events``.

    Rebalancing writes a small shard to one file and distributes a large one across many tasks.
    """
    writer = events.hint("rebalance", *SHARD_COLUMNS).write.partitionBy(*SHARD_COLUMNS)
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        archive_path, mode="overwrite"
    )


def read_event_shards(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the events in an archive. Use :func:`shards` to filter them."""
    return spark.read.schema(SCHEMAS["app_events"]).parquet(archive_path)

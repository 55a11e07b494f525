"""User metrics that shuffle a few small sketches instead of one row per user."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aliased_columns
from tallyhouse.functions.times import micros_to_utc_date
from tallyhouse.operators.events import (
    USER_ID_COLUMN,
    filter_known_users,
    with_valid_date,
)
from tallyhouse.operators.retention import ROLLING_WINDOWS

# HyperLogLog with 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%. IDs are hashed
# first because the sketch ignores empty strings.
_USER_SKETCH = f"hll_sketch_agg(IF({USER_ID_COLUMN} IS NULL, NULL, xxhash64({USER_ID_COLUMN})), 14)"


def approx_event_users(events: DataFrame) -> DataFrame:
    """Return the exact event count and approximate distinct user count per date and event name."""
    totals = aliased_columns(
        event_count="count(*)",
        approx_users=f"least(hll_sketch_estimate({_USER_SKETCH}), count(*))",
    )
    return with_valid_date(events.groupBy("event_date", "event_name").agg(*totals))


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one mergeable ``sketch`` of active users per UTC ``date``."""
    events_by_date = filter_known_users(events).groupBy(
        *aliased_columns(date=micros_to_utc_date("event_timestamp"))
    )
    return events_by_date.agg(*aliased_columns(sketch=_USER_SKETCH))


def approx_rolling_users(
    sketches: DataFrame, windows: Sequence[int] = ROLLING_WINDOWS
) -> DataFrame:
    """Estimate distinct users over the trailing ``windows`` (in days) by merging daily sketches."""
    estimates = {
        f"users_{days}d": f"hll_sketch_estimate(hll_union_agg(IF(age < {days}, sketch, NULL), true))"
        for days in windows
    }
    return (
        sketches.selectExpr(
            "date", "sketch", f"explode(sequence(0, {max(windows) - 1})) AS age"
        )
        .groupBy(*aliased_columns(date="date_add(date, age)"))
        .agg(*aliased_columns(age="min(age)", **estimates))
        .filter("age = 0")
        .drop("age")
    )


def heavy_users(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Return devices that send more than ``share`` of all events, as candidates for the exclusion list.

    The counts are exact. Partial aggregation reduces a high-volume device to one row per task before the
    shuffle, and the overall total reuses that shuffle.
    """
    counts = (
        filter_known_users(events)
        .groupBy(USER_ID_COLUMN)
        .agg(*aliased_columns(approx_events="count(*)"))
    )
    total = counts.agg(F.sum("approx_events")).scalar()
    return counts.withColumn("total_events", total).filter(
        f"approx_events > {share} * total_events"
    )

"""Daily counts and data quality checks over the event log.

Distinct users are counted with one ``count(DISTINCT ...)`` per aggregation. Spark first deduplicates by group
and user within each task and shuffles on both, so high-volume days and devices do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.sql import (
    any_of,
    first_matching_label,
    aliased_columns,
    is_in,
)
from tallyhouse.functions.times import compact_date, to_utc_date
from tallyhouse.operators.rows import filter_without_pushdown
from tallyhouse.settings import NIGHTLY_START, Exclusions
from tallyhouse.sources.event_shards import FINAL, INTRADAY, SHARD_COLUMNS

USER_ID_COLUMN = "user_pseudo_id"
SESSION_START = "session_start"
APP_OPEN = "app_open"
# Events collected automatically by the analytics SDK.
SESSION_EVENTS = (
    SESSION_START,
    APP_OPEN,
    "first_open",
    "user_engagement",
    "screen_view",
)

_EVENT_AND_USER_COUNTS = {
    "event_count": "count(*)",
    "unique_users": f"count(DISTINCT {USER_ID_COLUMN})",
}


def filter_known_users(events: DataFrame) -> DataFrame:
    """Keep events with a non-null user ID."""
    return events.filter(f"{USER_ID_COLUMN} IS NOT NULL")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate known users' events by user, timestamp and name, removing repeated exports."""
    return (
        filter_known_users(events)
        .select(USER_ID_COLUMN, "event_timestamp", "event_name")
        .distinct()
    )


def with_valid_date(df: DataFrame) -> DataFrame:
    """Parse ``event_date`` into a leading ``date`` column and drop rows with an invalid date.

    Each date has only one valid string form, so jobs group by the string and parse it once per group.
    """
    parsed = df.selectExpr(
        f"{compact_date('event_date')} AS date", "* EXCEPT (event_date)"
    )
    return filter_without_pushdown(parsed, "date IS NOT NULL")


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Count rows and distinct users per date and event name. Uses the app's reported date, not the UTC date."""
    return with_valid_date(
        events.groupBy("event_date", "event_name").agg(
            *aliased_columns(**_EVENT_AND_USER_COUNTS)
        )
    )


def session_event_counts(
    events: DataFrame, names: Sequence[str] = SESSION_EVENTS
) -> DataFrame:
    """Compute :func:`daily_event_counts` for the standard session events."""
    return daily_event_counts(events.filter(is_in("event_name", names)))


def user_property_counts(events: DataFrame, limit: int | None = None) -> DataFrame:
    """Count distinct users per date, user property and non-empty value.

    ``limit`` keeps the largest groups across all dates. It is applied before empty values are filtered
    out, so fewer than ``limit`` rows may be returned.
    """
    properties = (
        events.selectExpr("event_date", USER_ID_COLUMN, "inline(user_properties)")
        .selectExpr(
            "event_date",
            USER_ID_COLUMN,
            "key AS property",
            "value.string_value AS value",
        )
        .filter("property IS NOT NULL AND value IS NOT NULL")
    )
    grouped = properties.groupBy("event_date", "property", "value")
    counts = with_valid_date(
        grouped.agg(*aliased_columns(user_count=f"count(DISTINCT {USER_ID_COLUMN})"))
    )
    if limit is not None:
        counts = counts.orderBy(
            F.desc("user_count"), "date", "property", "value"
        ).limit(limit)
    return counts.filter("value != ''")


def daily_activity(events: DataFrame) -> DataFrame:
    """Count session starts and distinct devices that opened the app, for each date with any event."""
    agg_exprs = aliased_columns(
        sessions=f"count_if(event_name = '{SESSION_START}')",
        active_devices=f"count(DISTINCT IF(event_name = '{APP_OPEN}', {USER_ID_COLUMN}, NULL))",
    )
    return with_valid_date(events.groupBy("event_date").agg(*agg_exprs))


def activity_from_counts(event_counts: DataFrame) -> DataFrame:
    """Derive :func:`daily_activity` from stored :func:`daily_event_counts` without rescanning events."""
    return event_counts.groupBy("date").agg(
        *aliased_columns(
            sessions=f"sum(IF(event_name = '{SESSION_START}', event_count, 0))",
            active_devices=f"max(IF(event_name = '{APP_OPEN}', unique_users, 0))",
        )
    )


def exclude_traffic(events: DataFrame, exclusions: Exclusions) -> DataFrame:
    """Drop test traffic. Events with a null in a field that has an exclusion list are also dropped."""
    return events.filter(f"NOT {any_of(_exclusion_conditions(exclusions).values())}")


def excluded_traffic(events: DataFrame, exclusions: Exclusions) -> DataFrame:
    """Count rows and users by shard and first matching :func:`exclude_traffic` reason."""
    conditions = _exclusion_conditions(exclusions)
    reason = first_matching_label(
        {**conditions, "null_field": f"{any_of(conditions.values())} IS NULL"},
        otherwise="kept",
    )
    return events.groupBy(*SHARD_COLUMNS, *aliased_columns(reason=reason)).agg(
        *aliased_columns(**_EVENT_AND_USER_COUNTS)
    )


def _exclusion_conditions(exclusions: Exclusions) -> dict[str, str]:
    return {
        "listed_user": is_in(USER_ID_COLUMN, exclusions.users),
        "listed_city": is_in("geo.city", exclusions.cities),
        "listed_country": is_in("geo.country", exclusions.countries),
    }


def summarise_shards(events: DataFrame) -> DataFrame:
    """Return row, user and property entry counts and the event time range for each shard."""
    return events.groupBy(*SHARD_COLUMNS).agg(
        *aliased_columns(
            **_EVENT_AND_USER_COUNTS,
            property_entries="sum(coalesce(array_size(user_properties), 0))",
            first_event_at="timestamp_micros(min(event_timestamp))",
            last_event_at="timestamp_micros(max(event_timestamp))",
        )
    )


def required_lookback() -> str:
    """Build a SQL expression for the minimum lookback, in days, a nightly run needs to pick up a landed row."""
    last_missed_run_date = to_utc_date(
        f"landed_at - INTERVAL {NIGHTLY_START.hour} HOURS"
    )
    return f"greatest(datediff({last_missed_run_date}, shard_date) + 1, 1)"


def landing_delays(events: DataFrame) -> DataFrame:
    """Count rows by required lookback, with the cumulative share of rows each lookback covers.

    The unpartitioned window for the running total only processes one row per lookback value.
    """
    delays = events.groupBy(*aliased_columns(lookback_days=required_lookback())).agg(
        *aliased_columns(event_count="count(*)")
    )
    cumulative_share = ratio(
        "sum(event_count) OVER (ORDER BY lookback_days)", "sum(event_count) OVER ()"
    )
    return delays.select("*", *aliased_columns(share_covered=cumulative_share))


def reconcile_shards(events: DataFrame) -> DataFrame:
    """Compare the events in each day's intraday and final shards.

    Profiles are built from one shard kind and daily counts from the other, so a mismatch here explains
    discrepancies between them. Both kinds are counted in one aggregation to avoid a join.
    """
    event_counts = events.groupBy(
        "shard_date", USER_ID_COLUMN, "event_timestamp", "event_name"
    ).agg(
        *aliased_columns(
            final=f"count_if(shard_kind = '{FINAL}')",
            intraday=f"count_if(shard_kind = '{INTRADAY}')",
        )
    )
    return event_counts.groupBy("shard_date").agg(
        *aliased_columns(
            final_rows="sum(final)",
            intraday_rows="sum(intraday)",
            in_both="count_if(final > 0 AND intraday > 0)",
            final_only="count_if(final > 0 AND intraday = 0)",
            intraday_only="count_if(final = 0 AND intraday > 0)",
        )
    )

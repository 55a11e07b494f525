"""Cohort retention and rolling active users.

Events are first deduplicated to one row per user and UTC day. Even the most active device then has at most
one row per calendar day, so windows partitioned by user are safe from skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.sql import aliased_columns
from tallyhouse.functions.times import micros_to_utc_date
from tallyhouse.operators.events import USER_ID_COLUMN, filter_known_users

ROLLING_WINDOWS = (1, 7, 30)


def get_active_days(events: DataFrame) -> DataFrame:
    """Return one row per user and UTC ``date`` on which they sent an event."""
    return (
        filter_known_users(events)
        .select(
            USER_ID_COLUMN, *aliased_columns(date=micros_to_utc_date("event_timestamp"))
        )
        .distinct()
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """For each cohort (first active day) and day offset, count users active on that day, and on or after it."""
    user_window = f"OVER (PARTITION BY {USER_ID_COLUMN})"
    active_days = get_active_days(events).select(
        "date",
        *aliased_columns(
            cohort_date=f"min(date) {user_window}",
            is_last=f"date = max(date) {user_window}",
        ),
    )
    cohort_counts = active_days.groupBy(
        "cohort_date", *aliased_columns(day_no="datediff(date, cohort_date)")
    ).agg(*aliased_columns(active_users="count(*)", leaving="count_if(is_last)"))
    return cohort_counts.selectExpr(
        "cohort_date",
        "day_no",
        "sum(leaving) OVER (PARTITION BY cohort_date) AS cohort_users",
        "active_users",
        "sum(leaving) OVER (PARTITION BY cohort_date ORDER BY day_no DESC) AS retained_users",
    ).select("*", *aliased_columns(retention=ratio("retained_users", "cohort_users")))


def rolling_active_users(
    events: DataFrame, windows: Sequence[int] = ROLLING_WINDOWS
) -> DataFrame:
    """Return exact distinct user counts over the trailing ``windows`` (in days) for each date with activity.

    A window counts each user once, by their latest active day in it, and an active day remains the latest until
    the user's next one. It is therefore enough to count user days by date and gap to the next active day, then
    explode those few counts over the following days. This avoids exploding per-user rows into every window.
    """
    next_active_day = f"lead(date) OVER (PARTITION BY {USER_ID_COLUMN} ORDER BY date)"
    return (
        get_active_days(events)
        .select(
            "date",
            *aliased_columns(
                gap=f"least(datediff({next_active_day}, date), {max(windows)})"
            ),
        )
        .groupBy("date", "gap")
        .agg(*aliased_columns(users="count(*)"))
        .selectExpr("date", "users", "explode(sequence(0, gap - 1)) AS age")
        .groupBy(*aliased_columns(date="date_add(date, age)"))
        .agg(
            *aliased_columns(
                age="min(age)",
                **{f"users_{n}d": f"sum(IF(age < {n}, users, 0))" for n in windows},
            )
        )
        .filter("age = 0")
        .drop("age")
    )

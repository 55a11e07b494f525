"""Per-user behaviour profiles, with derived funnel stage and churn status."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.sql import (
    case_by_value,
    first_matching_label,
    literal,
    aliased_columns,
    is_in,
    explode_rows,
)
from tallyhouse.functions.times import micros_to_utc_date
from tallyhouse.operators.events import (
    SESSION_START,
    USER_ID_COLUMN,
    filter_known_users,
)
from tallyhouse.settings import DateRange

# Maps each profile counter column to the event it counts.
EVENT_COUNTERS = {
    "total_sessions": SESSION_START,
    "onboarding_events": "onboarding",
    "login_events": "login",
    "otp_events": "otp",
    "health_profile_events": "health_profile",
    "today_tab_visits": "today_tab",
    "peak_flow_logs": "peak_flow_card",
    "symptom_logs": "symptoms_card",
    "sleep_logs": "sleep_card",
    "treatment_views": "treatment_sheet",
    "progress_views": "progress",
}
# Custom events (five milestones and five features), which may follow an app-specific naming pattern.
APP_EVENTS = {
    counter: name for counter, name in EVENT_COUNTERS.items() if name != SESSION_START
}

# Funnel stages from earliest to latest, and the counter that qualifies a user for each.
NO_STAGE = "Bounced"
FUNNEL_STAGE_COUNTERS = {
    "Onboarding Only": "onboarding_events",
    "Reached Login": "login_events",
    "Reached OTP": "otp_events",
    "Health Profile Done": "health_profile_events",
    "Fully Activated": "today_tab_visits",
}
MILESTONES = tuple(
    EVENT_COUNTERS[counter] for counter in FUNNEL_STAGE_COUNTERS.values()
)


def event_counters_for_pattern(pattern: str) -> dict[str, str]:
    """Return :data:`EVENT_COUNTERS` with custom event names formatted by ``pattern``, e.g. ``"app_{}_ios"``."""
    return EVENT_COUNTERS | {
        counter: pattern.format(name) for counter, name in APP_EVENTS.items()
    }


def normalise_event_names(events: DataFrame, pattern: str) -> DataFrame:
    """Rename milestone and feature events that follow ``pattern`` to their canonical names.

    Names are swapped both ways, so an unrelated event that already uses a canonical name does not collide.
    """
    canonical_names = {
        pattern.format(name): name
        for name in APP_EVENTS.values()
        if pattern.format(name) != name
    }
    swaps = {
        old: literal(new)
        for pair in canonical_names.items()
        for old, new in (pair, reversed(pair))
    }
    return (
        events.withColumn(
            "event_name", F.expr(case_by_value("event_name", swaps, "event_name"))
        )
        if swaps
        else events
    )


def user_behavior(
    events: DataFrame, counters: Mapping[str, str] = EVENT_COUNTERS
) -> DataFrame:
    """Build one profile per user with their latest event's location, active UTC days and event counts.

    Aggregation runs in two stages to avoid collecting a device's unbounded event names into a single set.
    """
    return build_user_profiles(aggregate_user_events(events), counters)


def aggregate_user_events(events: DataFrame) -> DataFrame:
    """Compute the count of ``events``, active ``days`` and ``latest`` event per user and event name."""
    agg_exprs = aliased_columns(
        events="count(*)",
        days=f"collect_set({micros_to_utc_date('event_timestamp')})",
        latest="max(struct(event_timestamp, geo.city, geo.region, geo.country))",
    )
    return (
        filter_known_users(events).groupBy(USER_ID_COLUMN, "event_name").agg(*agg_exprs)
    )


def build_user_profiles(
    event_stats: DataFrame, counters: Mapping[str, str] = EVENT_COUNTERS
) -> DataFrame:
    """Roll up :func:`aggregate_user_events` into profiles. Rows are exploded by day and counted only at position 0."""
    exploded = event_stats.selectExpr("*", "posexplode(days) AS (place, day)")
    agg_exprs = aliased_columns(
        latest="max(latest)",
        first_seen_date="min(day)",
        last_seen_date="max(day)",
        total_day_span="bigint(datediff(max(day), min(day)))",
        days_actually_active="bigint(size(collect_set(day)))",
        total_events="sum(IF(place = 0, events, 0))",
        unique_features_used="count_if(place = 0 AND event_name IS NOT NULL)",
        **{
            counter: f"sum(IF(place = 0 AND event_name = {literal(event_name)}, events, 0))"
            for counter, event_name in counters.items()
        },
    )
    profiles = exploded.groupBy(USER_ID_COLUMN).agg(*agg_exprs)
    return profiles.selectExpr(
        USER_ID_COLUMN,
        "latest.city",
        "latest.region",
        "latest.country",
        f"* EXCEPT ({USER_ID_COLUMN}, latest)",
    )


def with_funnel_stage(
    profiles: DataFrame, stage_counters: Mapping[str, str] = FUNNEL_STAGE_COUNTERS
) -> DataFrame:
    """Add ``journey_stage``: the furthest milestone reached, even if earlier ones were skipped."""
    conditions = {
        stage: f"{counter} > 0" for stage, counter in reversed(stage_counters.items())
    }
    return profiles.select(
        "*",
        *aliased_columns(
            journey_stage=first_matching_label(conditions, otherwise=NO_STAGE)
        ),
    )


def with_churn_status(profiles: DataFrame, active_since: date | None) -> DataFrame:
    """Set ``current_status``: ``Active`` if last seen on or after ``active_since``, else ``Churned``."""
    status = first_matching_label(
        {"Active": DateRange(active_since).covers("last_seen_date")},
        otherwise="Churned",
    )
    return profiles.drop("current_status").select(
        "*", *aliased_columns(current_status=status)
    )


def churn_by_stage(profiles: DataFrame, active_since: date) -> DataFrame:
    """Count active and churned users for every funnel stage, and the users who reached at least that stage."""
    stages = [NO_STAGE, *FUNNEL_STAGE_COUNTERS]
    count_exprs = {}
    for i, stage in enumerate(stages):
        count_exprs[f"users_{i}"] = f"count_if(journey_stage = {literal(stage)})"
        count_exprs[f"churned_{i}"] = (
            f"count_if(journey_stage = {literal(stage)} AND current_status = 'Churned')"
        )
        count_exprs[f"reached_{i}"] = f"count_if({is_in('journey_stage', stages[i:])})"
    rows = (
        {
            "stage_no": literal(i + 1),
            "journey_stage": literal(stage),
            "users": f"users_{i}",
            "active_users": f"users_{i} - churned_{i}",
            "churned_users": f"churned_{i}",
            "users_reached": f"reached_{i}",
            "churn_rate": ratio(f"churned_{i}", f"users_{i}"),
        }
        for i, stage in enumerate(stages)
    )
    return (
        with_churn_status(profiles, active_since)
        .agg(*aliased_columns(**count_exprs))
        .select(explode_rows(rows))
    )

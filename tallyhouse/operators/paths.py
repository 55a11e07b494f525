"""User path analysis: sessionization, ordered funnels and event transitions.

A single device can send a large share of all events, so these operators handle skew with the time slices
described in :mod:`~.sequences`. Pass ``slice_seconds=None`` if a device may send them all within a minute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.sql import (
    case_by_value,
    literal,
    aliased_columns,
    is_in,
    explode_rows,
)
from tallyhouse.functions.times import MICROS_PER_SECOND, micros_to_utc_date
from tallyhouse.operators.behavior import MILESTONES
from tallyhouse.operators.events import (
    SESSION_START,
    USER_ID_COLUMN,
    deduplicate_events,
    filter_known_users,
)
from tallyhouse.operators.sequences import SLICE_SECONDS, with_slice, with_next_values


def session_depth(
    events: DataFrame, slice_seconds: int | None = SLICE_SECONDS
) -> DataFrame:
    """Return one row per session, which runs from a user's session start until their next one.

    Events with the same timestamp as a start belong to the new session. Events before a user's first start are dropped.
    """
    start_expr = f"IF(event_name = '{SESSION_START}', event_timestamp, NULL)"
    slice_partition = f"PARTITION BY {USER_ID_COLUMN}, slice"
    partial_sessions = (
        with_slice(
            deduplicate_events(events),
            USER_ID_COLUMN,
            ["event_timestamp"],
            slice_seconds,
        )
        .select(
            "*",
            *aliased_columns(
                start=f"max({start_expr}) OVER ({slice_partition} ORDER BY event_timestamp)"
            ),
        )
        .groupBy(USER_ID_COLUMN, "slice", "start", "event_name")
        .agg(*aliased_columns(ended="max(event_timestamp)", events="count(*)"))
    )
    # Only events before a slice's first start, or from its last start onward, can share a session with another
    # slice. They are merged in the user's partition where `lane` is null; the sessions in between are complete.
    with_lane = partial_sessions.select(
        "*",
        *aliased_columns(
            lane=f"IF(start < max(start) OVER ({slice_partition}), slice, NULL)"
        ),
    )
    forward_filled_start = f"max(start) OVER (PARTITION BY {USER_ID_COLUMN}, lane ORDER BY slice, start NULLS FIRST)"
    return (
        with_lane.select(
            "*",
            *aliased_columns(started_at=f"timestamp_micros({forward_filled_start})"),
        )
        .filter("started_at IS NOT NULL")
        .groupBy(USER_ID_COLUMN, "lane", "started_at")
        .agg(
            *aliased_columns(
                ended_at="timestamp_micros(max(ended))",
                event_count="sum(events)",
                features_used="count(DISTINCT event_name)",
            )
        )
        .drop("lane")
    )


def ordered_funnel(
    events: DataFrame,
    steps: Sequence[str] = MILESTONES,
    slice_seconds: int | None = SLICE_SECONDS,
) -> DataFrame:
    """Count the users who completed each step in order, with the conversion and mean time from the previous step.

    A step is completed by the user's first matching event at or after their completion of the previous step.
    """
    if len(set(steps)) != len(steps):
        raise ValueError("the steps of a funnel must differ")
    step_indices = range(len(steps))
    step_events = (
        filter_known_users(events)
        .filter(is_in("event_name", steps))
        .select(
            USER_ID_COLUMN,
            *aliased_columns(
                step=case_by_value(
                    "event_name", {name: literal(i) for i, name in enumerate(steps)}
                ),
                at="event_timestamp",
            ),
        )
        .distinct()
    )
    # Any step could be a user's next when a slice begins. Evaluating every entry step finds the few events
    # in the slice that could complete a step, and only those candidates are compared across slices.
    slice_completions = _with_step_completion_times(
        with_slice(step_events, USER_ID_COLUMN, ["at"], slice_seconds),
        f"{USER_ID_COLUMN}, slice",
        len(steps),
        entries=step_indices,
    )
    candidate_conditions = {
        i: f"at IN ({', '.join(_step_time_column(entry_step, i) for entry_step in range(i + 1))})"
        for i in step_indices
    }
    candidates = slice_completions.filter(
        case_by_value("step", candidate_conditions)
    ).select(USER_ID_COLUMN, "step", "at")
    time_columns = [_step_time_column(0, i) for i in step_indices]
    user_completions = (
        _with_step_completion_times(candidates, USER_ID_COLUMN, len(steps), entries=[0])
        .select(USER_ID_COLUMN, *time_columns)
        .distinct()
    )

    agg_exprs = {f"users_{i}": f"count({time_columns[i]})" for i in step_indices}
    agg_exprs |= {
        f"micros_{i}": f"avg({time_columns[i]} - {time_columns[i - 1]})"
        for i in step_indices[1:]
    }
    rows = (
        {
            "step_no": literal(i + 1),
            "event_name": literal(steps[i]),
            "users": f"users_{i}",
            "conversion": (
                ratio(f"users_{i}", f"users_{i - 1}") if i else "double(NULL)"
            ),
            "mean_seconds": (
                f"micros_{i} / {MICROS_PER_SECOND}" if i else "double(NULL)"
            ),
        }
        for i in step_indices
    )
    return user_completions.agg(*aliased_columns(**agg_exprs)).select(
        explode_rows(rows)
    )


def _step_time_column(entry_step: int, step: int) -> str:
    return f"passed_{step}_from_{entry_step}"


def _with_step_completion_times(
    step_events: DataFrame, partition_by: str, steps: int, entries: Sequence[int]
) -> DataFrame:
    """Add each step's completion time within ``partition_by``, for every entry step in ``entries``."""
    for step in range(steps):
        time_exprs = {}
        for entry_step in (entry_step for entry_step in entries if entry_step <= step):
            is_in_order = (
                "true"
                if entry_step == step
                else f"at >= {_step_time_column(entry_step, step - 1)}"
            )
            completion_time = f"min(IF(step = {step} AND {is_in_order}, at, NULL))"
            time_exprs[_step_time_column(entry_step, step)] = (
                f"{completion_time} OVER (PARTITION BY {partition_by})"
            )
        step_events = step_events.select("*", *aliased_columns(**time_exprs))
    return step_events


def count_transitions_to_goal(
    events: DataFrame, goal: str, slice_seconds: int | None = SLICE_SECONDS
) -> DataFrame:
    """Count transitions from ``event_name`` to ``next_name`` up to each user's first ``goal`` event.

    Paths are ordered by timestamp, then event name. ``next_name`` is null at the end of a path, including at the goal.
    """
    user_events = filter_known_users(events).select(
        "*", *aliased_columns(day=micros_to_utc_date("event_timestamp"))
    )
    # Attach the goal timestamp to each of a user's days, so the join key includes the day and limits skew.
    path_days = (
        user_events.groupBy(USER_ID_COLUMN, "day")
        .agg(
            *aliased_columns(
                arrived=f"min(IF(event_name = {literal(goal)}, event_timestamp, NULL))"
            )
        )
        .selectExpr(
            USER_ID_COLUMN,
            "day",
            f"min(arrived) OVER (PARTITION BY {USER_ID_COLUMN}) AS arrived",
        )
        .filter(f"arrived IS NULL OR day <= {micros_to_utc_date('arrived')}")
    )
    path_events = user_events.join(path_days, [USER_ID_COLUMN, "day"]).filter(
        "arrived IS NULL OR event_timestamp < arrived"
        f" OR (event_timestamp = arrived AND event_name <= {literal(goal)})"
    )
    transitions = with_next_values(
        deduplicate_events(path_events),
        USER_ID_COLUMN,
        ["event_timestamp", "event_name"],
        ["event_name"],
        slice_seconds,
    )
    return transitions.groupBy(
        "event_name", *aliased_columns(next_name="next.event_name")
    ).agg(*aliased_columns(steps="count(*)"))

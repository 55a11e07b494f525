"""Tests for daily event counts, user profiles and the jobs that load them."""

from dataclasses import replace
from datetime import timedelta

import pytest

from tallyhouse import Exclusions, Run
from tallyhouse.operators import behavior, events
from tallyhouse.plans import loads
from tallyhouse.plans.backfill import backfill_event_counts, store_provisional_counts
from tallyhouse.warehouse.catalog import EVENT_COUNTS
from tests.builders import day, make_event, utc_timestamp, naive_timestamp
from tests.support import rows

RUN = Run(
    target_date=day("04-30"), exclusions=Exclusions(cities=("Lab",), users=("it's QA",))
)


def test_counts_use_event_date_and_final_shards_in_lookback_window(land):
    landing = land(
        app_events=[
            *[make_event("a", event_date="20250421")] * 2,
            make_event(None, event_date="20250421"),
            make_event("b", event_date="20250431"),
            make_event("c", kind="intraday"),
            make_event("d", at="03-31 10:00"),
            make_event("e", at="03-31 10:00", shard_date=day("04-01")),
        ]
    )
    assert rows(loads.event_counts.batch(landing, RUN)) == [
        (day("03-31"), "app_open", 1, 1),
        (day("04-21"), "app_open", 3, 1),
    ]


def test_empty_property_values_count_toward_limit_before_being_dropped(land):
    properties = [
        ("plan", ""),
        ("plan", "free"),
        ("plan", "free"),
        ("plan", None),
        (None, "x"),
    ]
    landing = land(
        app_events=[
            make_event("a", properties=properties),
            make_event(None, properties=[("age", "9")]),
        ]
    )
    events_df = landing.read("app_events")
    assert rows(
        events.user_property_counts(events_df, limit=2), "value", "user_count"
    ) == [("free", 1)]
    assert rows(events.user_property_counts(events_df), "value", "user_count") == [
        ("9", 0),
        ("free", 1),
    ]


def test_nulls_are_excluded_only_for_columns_with_an_exclusion_list(land):
    landing = land(
        app_events=[
            make_event("a"),
            make_event("b", city=None),
            make_event("c", city="Lab"),
            make_event("it's QA"),
        ]
    )
    events_df = landing.read("app_events")
    assert rows(
        events.exclude_traffic(events_df, RUN.exclusions), events.USER_ID_COLUMN
    ) == [("a",)]
    assert events.exclude_traffic(events_df, Exclusions(users=("a",))).count() == 3
    assert events.exclude_traffic(events_df, Exclusions()).count() == 4


def test_profiles(land):
    app_events = [
        make_event("skipper", "today_tab"),
        make_event("regular", "otp", at="03-30 23:59:59.999999"),
        make_event("regular", "onboarding", at="03-31 00:00"),
        make_event("regular", "login", at="03-31 09:00"),
        make_event("regular", "login", at="04-30 23:59:59.999999", city="Oak"),
        make_event("regular", "otp", at="05-01 00:00"),
        make_event("visitor", "Login"),
    ]
    profiles_df = loads.user_behavior.batch(
        land(app_events=[e | {"shard_kind": "intraday"} for e in app_events]), RUN
    )
    columns = (
        "city",
        "total_day_span",
        "days_actually_active",
        "unique_features_used",
        "journey_stage",
    )
    assert rows(profiles_df, events.USER_ID_COLUMN, *columns) == [
        ("regular", "Oak", 30, 2, 2, "Reached Login"),
        ("skipper", "Elm", 0, 1, 1, "Fully Activated"),
        ("visitor", "Elm", 0, 1, 1, "Bounced"),
    ]


def test_profiles_use_configured_event_name_pattern(land):
    landing = land(
        app_events=[
            make_event("a", name, kind="intraday")
            for name in ("session_start", "x_login", "otp")
        ]
    )
    profiles_df = loads.user_behavior.batch(landing, replace(RUN, event_pattern="x_{}"))
    assert rows(profiles_df, "total_sessions", "journey_stage") == [
        (1, "Reached Login")
    ]


def test_late_arriving_event_is_counted_only_if_a_later_run_covers_its_shard(
    land, warehouse
):
    late_arrival_time = utc_timestamp("04-12")
    landing = land(
        app_events=[
            make_event("a", at="03-20 10:00"),
            make_event("b", at="03-20 10:00", landed_at=late_arrival_time),
            make_event("a", at="04-05 10:00"),
            make_event("b", at="04-05 10:00", landed_at=late_arrival_time),
        ]
    )
    for target_date in ("04-10", "04-30", "04-30"):
        loads.event_counts(landing, warehouse, RUN.as_scheduled(day(target_date)))
    assert rows(
        warehouse[EVENT_COUNTS].read(), "date", "unique_users", "created_at"
    ) == [
        (day("03-20"), 1, naive_timestamp("04-11 02:00")),
        (day("04-05"), 2, naive_timestamp("04-11 02:00")),
    ]


@pytest.mark.parametrize("stop_after", [0, 1, 2])
def test_resumed_backfill_result_is_independent_of_interruption_point(
    land, warehouse, stop_after
):
    event_times = [utc_timestamp("04-24 10:00") + timedelta(days=n) for n in range(8)]
    shard_dates = [day("04-25"), day("04-30")]
    final_events = [
        make_event("a", at=ts, shard_date=shard_date)
        for ts in event_times
        for shard_date in shard_dates
    ]
    intraday_events = [
        make_event(user, at=ts, kind="intraday")
        for user in "xyz"
        for ts in (event_times[3], "01-01 10:00")
    ]
    landing = land(app_events=final_events + intraday_events)
    run = replace(RUN, lookback_days=6)

    store_provisional_counts(landing, warehouse, run)
    assert (
        backfill_event_counts(
            landing, warehouse, run, chunk_days=2, max_chunks=stop_after
        )
        == 3 - stop_after
    )
    assert 2 <= warehouse[EVENT_COUNTS].read().count() < 9
    remaining_chunks = backfill_event_counts(
        landing, warehouse, run, chunk_days=2, max_chunks=3 - stop_after, resume=True
    )

    assert remaining_chunks == 0
    expected = [(day("01-01"), 3, 3)] + [(ts.date(), 2, 1) for ts in event_times]
    assert (
        rows(warehouse[EVENT_COUNTS].read(), "date", "event_count", "unique_users")
        == expected
    )


def test_profiles_handle_device_with_high_cardinality_event_names(spark):
    events_df = spark.range(300_000).selectExpr(
        "'hot' AS user_pseudo_id",
        "IF(id < 3, 'login', string(id % 100000)) AS event_name",
        "id * 1000000 AS event_timestamp",
        "struct(string(id) AS city, '' AS region, '' AS country) AS geo",
    )
    columns = (
        "city",
        "days_actually_active",
        "total_events",
        "unique_features_used",
        "login_events",
    )
    assert rows(behavior.user_behavior(events_df), *columns) == [
        ("299999", 4, 300_000, 100_001, 3)
    ]


@pytest.mark.parametrize(
    ("property_groups", "stored"), [(None, 1000), (3, 3), (0, 1001)]
)
def test_property_group_limit_is_configurable_per_run(land, property_groups, stored):
    landing = land(
        app_events=[make_event("a", properties=[("plan", str(n)) for n in range(1001)])]
    )
    assert (
        loads.user_properties.batch(
            landing, replace(RUN, property_groups=property_groups)
        ).count()
        == stored
    )

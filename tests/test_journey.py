"""Tests for user journey stages, tenure and status."""

from tallyhouse import DateRange, Landing, Run
from tallyhouse.operators import journey
from tallyhouse.plans import loads
from tallyhouse.warehouse.catalog import USER_JOURNEY, quarantine_of
from tests.builders import day, make_journey_record
from tests.hostile import FuzzInputGenerator
from tests.support import rows


def classify_records(land, column, *records):
    stages_df = journey.get_record_stages(
        land(journey_records=list(records)).read("journey_records")
    )
    return [value for _, value in rows(stages_df, "record_id", column)]


def test_stage_classification(land):
    unknown_indicator_record = make_journey_record("u", logs=9) | {
        "health_indicators": {"hi_new": 1, "hi_vitals": None}
    }
    assert classify_records(
        land,
        "journey_stage",
        unknown_indicator_record,
        make_journey_record("u", flags=0, logs=50),
        make_journey_record("u", flags=3),
        make_journey_record("u"),
        make_journey_record("u", logs=9, meeps=1),
        make_journey_record("u", logs=10, meeps=1),
    ) == [
        "active_logger",
        "onboarding",
        "setup",
        "activated",
        "early_logger",
        "engaged_mdric",
    ]


def test_tenure_counts_24_hour_periods_not_calendar_days(land):
    def make_record(**activity_times):
        return make_journey_record("u", signed_up="2025-01-01T23:00Z", **activity_times)

    assert classify_records(
        land,
        "days_active",
        make_record(last_log="2025-01-02T01:00Z", last_meep="2025-03-01"),
        make_record(last_meep="2025-01-02T23:00Z"),
        make_record(last_log="2025-01-01T21:00Z"),
        make_record(),
    ) == [1, 2, 0, 0]


def test_status_uses_last_meep_even_if_last_log_is_newer(land):
    assert classify_records(
        land,
        "current_status",
        make_journey_record("u", last_meep="2025-04-12T02:00:01Z"),
        make_journey_record(
            "u", last_meep="2025-04-12T02:00:00Z", last_log="2025-04-20"
        ),
        make_journey_record("u", last_meep="(never)", last_log="2026-01-01"),
        make_journey_record("u"),
    ) == ["active", "inactive", "active", "inactive"]


def test_load_keeps_entire_latest_record_and_quarantines_missing_user_ids(
    land, warehouse
):
    null_user_record = make_journey_record(None)
    older_record = make_journey_record("u", logs=3) | {"session": {"city": "Elm"}}
    landing = land(
        journey_records=[
            null_user_record,
            null_user_record,
            older_record,
            make_journey_record("u", logs=1),
        ]
    )
    loads.user_journey(landing, warehouse, Run())
    assert rows(warehouse[USER_JOURNEY].read(), "hd_food", "city", "has_session") == [
        (1, None, False)
    ]
    quarantined_rows = rows(
        warehouse[quarantine_of(USER_JOURNEY)].read(), "source_id", "reason"
    )
    assert quarantined_rows == [(null_user_record["record_id"], "missing_user_id")]


def test_total_logs_overflow_is_reported_and_preserves_stage(land, warehouse):
    overflow_record = make_journey_record("u", logs=2**63 - 1) | {
        "health_indicators": {"hi_vitals": 1}
    }
    in_range_record = make_journey_record("v") | {
        "health_indicators": {"a": 2**63 - 1, "b": 5, "c": 1 - 2**63, "d": None}
    }
    loads.user_journey(
        land(journey_records=[overflow_record, in_range_record]), warehouse, Run()
    )
    stored_rows = rows(warehouse[USER_JOURNEY].read(), "total_logs", "journey_stage")
    assert stored_rows == [(0, "active_logger"), (5, "early_logger")]
    quarantined_rows = rows(
        warehouse[quarantine_of(USER_JOURNEY)].read(), "source_id", "reason"
    )
    assert quarantined_rows == [(overflow_record["record_id"], "sum_overflow")]


def test_incremental_run_reads_only_records_fetched_since_start_date(land):
    landing = land(
        journey_records=[
            make_journey_record("old", "04-19 23:59"),
            make_journey_record("new", "04-21 02:00"),
        ]
    )
    run = Run(report_days=DateRange(day("04-20"), day("04-20")))
    assert rows(loads.user_journey.batch(landing, run), "user_id") == [("new",)]


def test_transitions_are_independent_of_partitioning(land, uncoalesced):
    landing = land(journey_records=FuzzInputGenerator(2).journey_records())
    landings = Landing(uncoalesced, landing.root), landing
    uncoalesced_df, coalesced_df = (
        journey.stage_transitions(source.read("journey_records")).drop("mean_days")
        for source in landings
    )
    assert rows(uncoalesced_df) == rows(coalesced_df) != []

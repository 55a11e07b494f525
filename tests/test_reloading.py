"""Loading report date ranges in any order produces the same table as a full-history load."""

from dataclasses import replace
from functools import partial
from itertools import permutations

import pytest

from tallyhouse import DateRange, Landing, Run
from tallyhouse.plans import loads
from tallyhouse.queries.sample import LATEST_NIGHTLY_RUN, create_warehouse
from tallyhouse.session import run_in_parallel
from tests.builders import (
    make_ad_page,
    day,
    make_event,
    make_journey_record,
    utc_timestamp,
    post,
    segment,
    make_studio_file,
    naive_timestamp,
    write_inputs,
)
from tests.support import rows

EARLY = DateRange(end=day("02-09"))
MIDDLE = DateRange(day("02-10"), day("03-15"))
LATE = DateRange(day("03-16"))
LOAD_ORDERS = {
    "forwards, then the oldest again": (EARLY, MIDDLE, LATE, EARLY),
    "backwards": (LATE, MIDDLE, EARLY),
}
REPORT_LOADS = [load for load in loads.LOADS if load.source != "events"]


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory):
    """Return each load's stored rows for a full-history run and for each load order. Loads run in parallel."""
    landing = Landing(spark, str(data_root / "sf0.01"))

    def load_ranges(load, ranges):
        warehouse = create_warehouse(spark)
        for date_range in ranges:
            load(
                landing, warehouse, replace(LATEST_NIGHTLY_RUN, report_days=date_range)
            )
        return rows(warehouse[load.spec].read())

    def load_all_orders(load):
        orders = {"whole": [DateRange()], **LOAD_ORDERS}
        return load.name, {
            name: load_ranges(load, ranges) for name, ranges in orders.items()
        }

    return dict(
        run_in_parallel(
            spark, [partial(load_all_orders, load) for load in REPORT_LOADS]
        )
    )


@pytest.mark.parametrize("order", LOAD_ORDERS)
@pytest.mark.parametrize("name", [load.name for load in REPORT_LOADS])
def test_date_ranges_loaded_in_any_order_match_full_load(tables, name, order):
    assert tables[name][order] == tables[name]["whole"] != []


@pytest.fixture
def after(spark, warehouse, tmp_path_factory):
    """Provide a function that loads each batch from its own landing directory, then reads the table's ``columns``."""

    def load_batches(load, columns, *batches):
        for records in batches:
            landing_dir = tmp_path_factory.mktemp("delivery")
            write_inputs(
                landing_dir, dict.fromkeys(load.inputs, []) | {load.inputs[0]: records}
            )
            load(Landing(spark, str(landing_dir)), warehouse, Run())
        return rows(warehouse[load.spec].read(), *columns.split())

    return load_batches


def test_late_arriving_stale_records_do_not_overwrite_newer_ones(after):
    def make_ad_batch(spend, fetched_at):
        return [
            make_ad_page(
                "meta",
                [{"date_start": "2025-04-01", "spend": spend}],
                fetched=fetched_at,
            )
        ]

    def make_studio_batch(views, fetched_at):
        return [
            make_studio_file(
                "Totals.csv", f"Date,Engaged views\n2025-01,{views}", fetched=fetched_at
            )
        ]

    newer, older = "04-22 02:00", "04-21 02:00"
    assert after(
        loads.meta_campaigns, "spend", make_ad_batch(2, newer), make_ad_batch(1, older)
    ) == [(2,)]
    assert after(
        loads.studio_totals,
        "engaged_views",
        make_studio_batch(2, newer),
        make_studio_batch(1, older),
    ) == [(2,)]
    lower_id_record = make_journey_record("a", logs=1)
    higher_id_record = make_journey_record("a", logs=2)
    assert after(
        loads.user_journey, "total_logs", [higher_id_record], [lower_id_record]
    ) == [(2,)]


def test_downloads_and_engagement_track_latest_report_independently(after):
    def make_downloads_report(count, processing_date):
        return segment("Date|Counts", f"2025-04-20|{count}", processed=processing_date)

    def make_both_reports(count, processing_date):
        return [
            make_downloads_report(count, processing_date),
            segment(
                "Impressions", count, name="App Engagement", processed=processing_date
            ),
        ]

    batches = (
        [make_downloads_report("3", "04-23")],
        make_both_reports("2", "04-22"),
        make_both_reports("1", "04-21"),
    )
    assert after(loads.store_daily, "downloads impressions", *batches) == [(3, 2)]


def test_keeps_latest_listing_per_platform_and_resolves_key_conflicts_by_later_run(
    after,
):
    first_batch = [
        post("facebook", "late", fetched_at=utc_timestamp("04-29"), message="late"),
        post("instagram", "tie"),
    ]
    second_batch = [
        post("facebook", "late", run="04-21", message="early"),
        post("facebook", "tie", message="page"),
    ]
    stored_rows = after(
        loads.post_insights, "post_id platform message", first_batch, second_batch
    )
    assert stored_rows == [("late", "facebook", "late"), ("tie", "instagram", "")]


def test_platform_overwritten_in_key_conflict_is_restored_in_any_run_order(spark, land):
    listings = [
        post(
            "facebook",
            "shared",
            run="04-20",
            fetched_at=utc_timestamp("04-25"),
            message="fetched again",
        ),
        post("instagram", "shared", run="04-21", message="media"),
        post(
            "facebook",
            "shared",
            run="04-22",
            fetched_at=utc_timestamp("04-23"),
            message="outdated",
        ),
    ]
    landing = land(social_posts=listings, social_insights=[])

    def load_runs(run_dates):
        warehouse = create_warehouse(spark)
        for i, run_date in enumerate(map(day, run_dates)):
            run_config = Run(
                report_days=DateRange(run_date, run_date),
                started_at=utc_timestamp(f"05-0{i + 1}"),
            )
            loads.post_insights(landing, warehouse, run_config)
        return rows(
            warehouse[loads.post_insights.spec].read(),
            "platform",
            "message",
            "created_at",
        )

    orders = [(*order, "04-22") for order in permutations(["04-20", "04-21", "04-22"])]
    results = run_in_parallel(
        spark,
        [partial(load_runs, run_dates) for run_dates in [*orders, ("04-21", "04-22")]],
    )
    created_at = naive_timestamp("05-01")
    assert results == 6 * [[("instagram", "media", created_at)]] + [
        [("facebook", "outdated", created_at)]
    ]
    assert rows(loads.post_insights.batch(landing, Run()), "platform") == [
        ("instagram",)
    ]


def test_backfill_does_not_overwrite_newer_profiles(land, warehouse):
    landing = land(
        app_events=[
            make_event("a", at=timestamp, kind="intraday")
            for timestamp in ("04-10 10:00", "04-20 10:00")
        ]
    )
    for target_date in ("04-20", "04-10"):
        loads.user_behavior(landing, warehouse, Run(day(target_date)))
    assert rows(warehouse[loads.user_behavior.spec].read(), "total_events") == [(2,)]

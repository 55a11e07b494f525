"""Tests for app store report processing."""

import json
from dataclasses import replace

from tallyhouse import DateRange, Run
from tallyhouse.operators import store
from tallyhouse.plans import loads
from tallyhouse.plans.analyses import audit_store_instances
from tallyhouse.warehouse.catalog import STORE_DAILY, quarantine_of
from tests.builders import day, segment
from tests.support import rows

RUN = Run(app_id="7")


def engagement(*lines, **kwargs):
    return segment(*lines, name="App Engagement", **kwargs)


def test_first_time_downloads(land):
    segments = [
        segment(
            "Date|App Apple ID|Download Type|Counts",
            "2025-01-01|7|First-time download|40",
            "2025-01-02|7|First-time download|3.9",
            "2025-01-02||1|2",
            "2025-01-02|7|Redownload|6",
            "2025-01-02|7|First-time download|n/a",
            "2025-01-03|8|First-time download|9",
        ),
        segment("Date|Download Type|Counts", "2025-01-02|Redownload|6", instance=2),
        segment("Date|Counts", "2025-01-01|6", instance=3),
        segment("Date|Unknown column", "2025-01-02|6", instance=3),
    ]
    aggregated_df = store.aggregate_downloads(
        land(store_segments=segments).read("store_segments"), RUN.app_id
    )
    downloads = rows(
        store.first_time_downloads(aggregated_df), "instance_no", "date", "downloads"
    )
    assert downloads == [(1, day("01-02"), 5), (2, day("01-02"), 0)]


def test_non_numeric_value_invalidates_column_for_entire_instance(land):
    segments = [
        engagement("Impressions|Total Impressions|Page Views", "100|1|5", "100|2|"),
        engagement("Impressions|impressions", "1,234|10"),
        engagement("Impressions", "100"),
        engagement("Apple ID|Page Views", "8|junk of another app"),
        engagement("Impressions|Total Impressions", "100|1", instance=2),
        engagement("Unknown column", "1", instance=3),
    ]
    aggregated_df = store.aggregate_engagement(
        land(store_segments=segments).read("store_segments"), RUN.app_id
    )
    totals = rows(
        store.engagement_totals(aggregated_df),
        "instance_no",
        "impressions",
        "page_views",
    )
    assert totals == [(1, 13, 5), (2, 100, 0), (3, 0, 0)]


def test_report_selection(land):
    segments = [
        segment(name="App Store Discovery", position=1),
        segment(name="b APP ENGAGEMENT", position=4, instance=3),
        segment(name="b APP ENGAGEMENT", position=9, instance=2),
        segment(name="a App Engagement", position=5),
        segment(name="App Crashes", position=0),
    ]
    selected_df = store.select_report(
        store.aggregate_instances(land(store_segments=segments).read("store_segments"))
    )
    assert rows(selected_df) == [("engagement", day("04-21"), "b APP ENGAGEMENT", 2, 1)]


def test_incremental_load_matches_full_load(land, warehouse):
    landing = land(
        store_segments=[
            segment("Date|Counts", "2025-04-20|1", processed="04-21"),
            engagement("Impressions", "50", processed="04-21"),
            segment("Date|Counts", "2025-04-20|2", processed="04-22"),
            segment(
                "Impressions", "999", name="App Store Discovery", processed="04-22"
            ),
            segment("Date|Counts", "2025-04-22|3", processed="04-23"),
            engagement("Impressions", "70", processed="04-24"),
        ]
    )
    full_load_warehouse = replace(warehouse, root=f"{warehouse.root}-at-once")
    loads.store_daily(landing, full_load_warehouse, RUN)
    for processing_date in map(day, ("04-21", "04-22", "04-23", "04-24")):
        loads.store_daily(
            landing,
            warehouse,
            replace(RUN, report_days=DateRange(processing_date, processing_date)),
        )

    for loaded_warehouse in (full_load_warehouse, warehouse):
        stored_rows = rows(
            loaded_warehouse[STORE_DAILY].read(), "date", "downloads", "impressions"
        )
        assert stored_rows == [(day("04-20"), 2, 50), (day("04-22"), 3, 0)]


def test_bigint_sum_overflow_is_quarantined_without_affecting_other_metrics(
    land, warehouse
):
    max_bigint = str(2**63 - 1)
    landing = land(
        store_segments=[
            segment(
                "Date|Counts",
                f"2025-04-19|{max_bigint}",
                "2025-04-19|2",
                processed="04-20",
            ),
            engagement("Impressions", "4", processed="04-20"),
            segment("Date|Counts", "2025-04-20|5"),
            engagement(
                "Impressions|Page Views|Device", f"{max_bigint}|10|Phone", "1|1|Tablet"
            ),
        ]
    )
    for _ in range(2):
        loads.store_daily(landing, warehouse, RUN)
    metric_columns = ("downloads", "impressions", "page_views")
    stored_rows = rows(warehouse[STORE_DAILY].read(), "date", *metric_columns)
    assert stored_rows == [(day("04-19"), 0, 4, 0), (day("04-20"), 5, 0, 11)]
    quarantined_rows = rows(
        warehouse[quarantine_of(STORE_DAILY)].read(), "reason", "payload"
    )
    assert [
        (reason, *json.loads(payload).values()) for reason, payload in quarantined_rows
    ] == [
        ("sum_overflow", "App Downloads", "2025-04-20", 1, "downloads", 2**63 + 1),
        ("sum_overflow", "App Engagement", "2025-04-21", 1, "impressions", 2**63),
    ]

    segments_df = landing.read("store_segments")
    totals_df = store.engagement_totals(
        store.aggregate_engagement(segments_df, RUN.app_id)
    )
    assert rows(totals_df, "impressions", "page_views") == [(None, 11), (4, 0)]
    downloads_df = store.first_time_downloads(
        store.aggregate_downloads(segments_df, RUN.app_id)
    )
    assert rows(downloads_df, "downloads") == [(None,), (5,)]
    assert (
        rows(
            store.traffic_sources(segments_df, RUN.app_id)
            .groupBy("date")
            .sum(*metric_columns)
        )
        == stored_rows
    )
    audit = rows(
        audit_store_instances(landing, warehouse, RUN),
        "role",
        "processing_date",
        "outcome",
        "overflow",
    )
    assert [row[2:] for row in audit] == [
        ("stored", overflow) for overflow in (True, False, False, True)
    ]


def test_audit_covers_every_instance_regardless_of_load_order(land, warehouse):
    landing = land(
        store_segments=[
            segment("Date|Counts", "2025-04-20|1", "2025-04-20|1"),
            segment("Date|Counts", "2025-04-20|9", instance=2),
            segment("Crashes", "3", name="App Crashes"),
            engagement("Impressions", "50"),
            segment("Date|Counts", "2025-04-20|2", processed="04-22"),
            engagement("Apple ID|Impressions", "8|50", processed="04-22"),
            segment("Date|Counts", "soon|2", processed="04-23"),
            engagement("Impressions", "60", processed="04-23"),
            segment("Date|Unknown column", "2025-04-23|2", processed="04-24"),
            segment(processed="04-25"),
        ]
    )
    for date_range in (
        DateRange(day("04-22")),
        DateRange(end=day("04-21")),
        DateRange(end=day("04-23")),
    ):
        loads.store_daily(landing, warehouse, replace(RUN, report_days=date_range))
    audit_df = audit_store_instances(landing, warehouse, RUN)
    assert rows(
        audit_df,
        "role",
        "day(processing_date)",
        "instance_no",
        "own_lines",
        "outcome",
        "day(date)",
    ) == [
        ("downloads", 21, 1, 2, "overwritten", 20),
        ("downloads", 21, 2, 1, "other_instance", None),
        ("downloads", 22, 1, 1, "stored", 20),
        ("downloads", 23, 1, 1, "no_date", None),
        ("downloads", 24, 1, 1, "no_count_column", None),
        ("downloads", 25, 1, 0, "no_lines", None),
        ("engagement", 21, 1, 1, "stored", 20),
        ("engagement", 22, 1, 0, "no_lines", None),
        ("engagement", 23, 1, 1, "no_downloads", None),
        ("none", 21, 1, 1, "other_report", None),
    ]

"""Tests that streaming output is independent of arrival order, batch boundaries and restarts."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import Landing, Run
from tallyhouse.queries.streams_sql import STREAM_USER_JOURNEY
from tallyhouse.sources.event_shards import write_event_shards
from tallyhouse.streaming import ads, events, journey, store
from tallyhouse.warehouse import layers, versions
from tallyhouse.warehouse.catalog import quarantine_of
from tests.builders import (
    make_ad_page,
    day,
    make_event,
    make_journey_record,
    keyword,
    utc_timestamp,
    segment,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    rows,
    collect_stage_metrics,
)


@pytest.fixture
def deliver(land, warehouse):
    """Land one file, process all available input, and return the selected columns of the stream's target table.

    With ``retry``, the stream first fails after writing the batch but before committing its checkpoint, so that
    Spark reprocesses the batch.
    """

    def run_stream(stream, records, *columns, retry=False):
        def write_then_fail(batch):
            stream.store(batch)
            raise RuntimeError("stopped for the test")

        landing = land(**{stream.input: records})
        if retry:
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                replace(stream, store=write_then_fail).start(
                    landing, warehouse, Run()
                ).awaitTermination()
        stream.start(landing, warehouse, Run()).awaitTermination()
        return rows(warehouse[stream.spec].read(), *columns)

    return run_stream


def test_event_counts(deliver):
    columns = ("date", "event_count", "unique_users")
    assert deliver(
        events.event_counts, [make_event("a"), make_event(None)], *columns
    ) == [(day("04-20"), 2, 1)]
    updates = [
        make_event("a"),
        make_event("just in time", landed_at=utc_timestamp("05-20 01:59:59")),
        make_event("too late", landed_at=utc_timestamp("05-20 02:00")),
        make_event("provisional", kind="intraday"),
        make_event("out of order", at="01-01 10:00"),
    ]
    assert deliver(events.event_counts, updates, *columns, retry=True) == [
        (day("01-01"), 1, 1),
        (day("04-20"), 4, 2),
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_unique_users_are_deduplicated_across_batches(deliver, step):
    duplicate = make_event("a")
    for retry, records in enumerate(
        [[duplicate, make_event("b")], [duplicate, duplicate]][::step]
    ):
        counts = deliver(
            events.event_counts, records, "event_count", "unique_users", retry=retry
        )
    assert counts == [(4, 2)]


@pytest.mark.parametrize("warehouse", [{"period": "day"}], indirect=True)
@pytest.mark.parametrize(
    ("stream", "state", "record"),
    [
        (
            events.event_counts,
            events.COUNTED_USERS,
            lambda date: make_event("a", at=f"{date} 10:00"),
        ),
        (
            ads.daily_metrics,
            ads.LIVE_AD_ITEMS,
            lambda date: make_ad_page("meta", [{"clicks": 1}], requested=date),
        ),
    ],
)
def test_batch_reads_only_affected_date_partitions(
    deliver, land, warehouse, stream, state, record
):
    land(ad_parents=[])
    deliver(stream, [record("04-19"), record("04-20")])
    (unaffected_file,) = Path(warehouse[state].folder.path).glob(
        "*/period=2025-04-19/*.parquet"
    )
    # Deliberately corrupt the file so that the stream fails if it reads this partition.
    unaffected_file.write_bytes(b"not Parquet")
    assert deliver(stream, [record("04-18"), record("04-20")], "day(date)") == [
        (18,),
        (19,),
        (20,),
    ]


@pytest.mark.parametrize("warehouse", [{"bucket_bytes": 2_000}], indirect=True)
def test_batch_looks_up_counted_users_once_with_bucket_pruning(
    deliver, warehouse, monkeypatch
):
    def lookup_spy(spec, *args, lookup=layers.rows_of_keys):
        matched_df = lookup(spec, *args)
        lookups.extend(
            [matched_df.inputFiles()] if spec is events.COUNTED_USERS else []
        )
        return matched_df

    deliver(events.event_counts, [make_event(f"user {i}") for i in range(5_000)])
    users_table = warehouse[events.COUNTED_USERS]
    lookups = []
    buckets = users_table.read().inputFiles()
    monkeypatch.setattr(layers, "rows_of_keys", lookup_spy)
    assert deliver(
        events.event_counts, [make_event("user 7"), make_event("new")], "unique_users"
    ) == [(5_001,)]
    assert (
        len(lookups) == 1
        and 1 <= len(set(lookups[0]) & set(buckets)) <= 2 < len(buckets) / 4
    )
    assert set(buckets) < set(
        users_table.read().inputFiles()
    ) and "Join" not in get_physical_plan(users_table.read())
    assert users_table.read().count() == 5_001


@pytest.mark.parametrize(
    "stopped",
    [events.COUNTED_USERS, events.LIVE_EVENT_COUNTS],
    ids=lambda spec: spec.name,
)
def test_batch_is_counted_exactly_once_when_either_write_fails(
    deliver, monkeypatch, stopped
):
    def fail_on_target_table(folder, *args, write=versions.write_version):
        if folder.path.endswith(stopped.name):
            raise RuntimeError("stopped for the test")
        return write(folder, *args)

    deliver(events.event_counts, [make_event("a")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(versions, "write_version", fail_on_target_table)
        deliver(events.event_counts, [make_event("a"), make_event("b")])
    assert deliver(
        events.event_counts,
        [make_event("b"), make_event("c")],
        "event_count",
        "unique_users",
    ) == [(5, 3)]


def test_store_batch_does_not_rewrite_totals_in_other_partitions(deliver, warehouse):
    deliver(
        store.store_daily, [segment("Date|Counts", "2025-03-09|5", processed="03-10")]
    )
    march_files = set(warehouse[store.DOWNLOAD_BATCH_TOTALS].read().inputFiles())
    assert deliver(
        store.store_daily, [segment("Date|Counts", "2025-04-20|2")], "downloads"
    ) == [(2,), (5,)]
    assert march_files < set(warehouse[store.DOWNLOAD_BATCH_TOTALS].read().inputFiles())


def test_archive_streams_one_file_per_batch_without_stateful_operators(
    spark, land, warehouse, tmp_path
):
    records = [
        make_event("a"),
        make_event("a", shard_date=day("04-21")),
        make_event("b", kind="intraday"),
    ]
    write_event_shards(
        land(app_events=records).read("app_events"),
        f"{tmp_path}/archive/app_events.parquet",
    )
    archive = Landing(spark, f"{tmp_path}/archive")

    counts_query = events.event_counts.start(
        archive, warehouse, Run(), files_per_batch=1
    )
    behavior_query = events.user_behavior.start(archive, warehouse, Run())
    counts_query.awaitTermination()
    behavior_query.awaitTermination()
    assert rows(
        warehouse[events.LIVE_EVENT_COUNTS].read(), "event_count", "unique_users"
    ) == [(2, 1)]
    assert rows(warehouse[events.LIVE_USER_BEHAVIOR].read(), "user_pseudo_id") == [
        ("b",)
    ]
    assert counts_query.lastProgress["batchId"] == 2
    assert (
        counts_query.lastProgress["stateOperators"]
        == behavior_query.lastProgress["stateOperators"]
        == []
    )


def test_streams_single_file_source(spark, data_root, warehouse):
    landing = Landing(spark, str(data_root / "sf0.001"))
    journey.user_journey.start(landing, warehouse, Run()).awaitTermination()
    stored_df = warehouse[journey.LIVE_USER_JOURNEY].read().drop("created_at")
    assert_same_rows(stored_df, connect_duckdb(landing.root), STREAM_USER_JOURNEY)


def test_user_behavior(deliver):
    def make_intraday_event(name, event_time):
        return make_event("a", name, event_time, kind="intraday")

    columns = (
        "first_seen_date",
        "days_actually_active",
        "total_events",
        "unique_features_used",
        "journey_stage",
    )
    deliver(events.user_behavior, [make_intraday_event("otp", "04-20 10:00")])
    updates = [
        make_intraday_event("login", "01-01 10:00"),
        make_intraday_event("login", "04-20 11:00"),
    ]
    assert deliver(events.user_behavior, updates, *columns, retry=True) == [
        (day("01-01"), 2, 3, 2, "Reached OTP")
    ]


def test_user_journey(deliver, warehouse):
    stale = make_journey_record("a", logs=1)
    null_user = make_journey_record(None)
    deliver(
        journey.user_journey,
        [make_journey_record("a", logs=2), make_journey_record("b", logs=3), null_user],
    )
    updates = [
        stale,
        null_user,
        make_journey_record("b", fetched="04-21 02:00", logs=4),
    ]
    assert deliver(
        journey.user_journey, updates, "user_id", "total_logs", retry=True
    ) == [("a", 2), ("b", 4)]
    assert warehouse[quarantine_of(journey.LIVE_USER_JOURNEY)].read().count() == 1


def test_restatement_lowers_daily_total_and_stale_fetch_is_ignored(
    deliver, land, warehouse
):
    land(ad_parents=[{"network": "apple", "id": "p1"}])
    columns = ("channel", "impressions", "installs")
    initial_pages = [
        make_ad_page(
            "apple", [keyword("tea", 50), keyword("tea", 40), keyword("cup", 7)]
        )
    ]
    assert deliver(ads.daily_metrics, initial_pages, *columns) == [("apple", 97, 0)]
    updates = [
        make_ad_page("apple", [keyword("tea", 10)], fetched="04-22 02:00"),
        make_ad_page("apple", [keyword("cup", 1000)], fetched="04-20 02:00"),
        make_ad_page("apple", [keyword("cup", "n/a")], fetched="04-23 02:00"),
        make_ad_page("meta", [{"impressions": "5"}]),
    ]
    assert deliver(ads.daily_metrics, updates, *columns, retry=True) == [
        ("apple", 17, 0),
        ("meta", 5, None),
    ]
    assert rows(warehouse[quarantine_of(ads.LIVE_DAILY_METRICS)].read(), "reason") == [
        ("bad_number",)
    ]


def test_sum_overflow_does_not_block_ad_stream(deliver, land, warehouse):
    land(ad_parents=[{"network": "apple", "id": "p1"}])
    pages = [
        make_ad_page(
            "apple",
            [keyword("huge", 2**63 - 1), keyword("huge", 1), keyword("sound", 7)],
        ),
        make_ad_page(
            "meta", [{"campaign_name": name, "impressions": 2**63 - 1} for name in "ab"]
        ),
    ]
    assert deliver(ads.daily_metrics, pages, "channel", "impressions") == [
        ("apple", 7),
        ("meta", None),
    ]
    assert rows(warehouse[quarantine_of(ads.LIVE_DAILY_METRICS)].read(), "reason") == [
        ("sum_overflow",)
    ]


def test_late_arriving_segments_update_store_table(deliver):
    def engagement(*lines, name="App Engagement"):
        return segment(*lines, name=name)

    def process_segments(*segments, retry=False):
        return deliver(
            store.store_daily,
            list(segments),
            "date",
            "downloads",
            "impressions",
            retry=retry,
        )

    initial_segments = segment("Date|Counts", "2025-04-19|5"), engagement(
        "Impressions|App Impressions", "100|10"
    )
    assert process_segments(*initial_segments) == [(day("04-19"), 5, 100)]
    next_day_segment = segment("Date|Counts", "2025-04-20|2")
    invalid_segment = engagement("Impressions", "n/a")
    assert process_segments(next_day_segment, invalid_segment, retry=True) == [
        (day("04-20"), 2, 10)
    ]
    preferred_segment = engagement("Impressions", "7", name="App Store Engagement")
    assert process_segments(
        preferred_segment, segment("Date|Units", "2025-04-20|1")
    ) == [(day("04-20"), 3, 7)]


def test_store_sum_overflow_is_quarantined_without_affecting_other_metrics(
    deliver, warehouse
):
    overflow_segment = segment(
        "Impressions|Page Views", f"{2**63 - 1}|10", "1|1", name="App Engagement"
    )
    segments = [segment("Date|Counts", "2025-04-20|5"), overflow_segment]
    assert deliver(
        store.store_daily, segments, "downloads", "impressions", "page_views"
    ) == [(5, 0, 11)]
    assert rows(warehouse[quarantine_of(store.LIVE_STORE_DAILY)].read(), "reason") == [
        ("sum_overflow",)
    ]


@pytest.mark.parametrize(("n_events", "n_batches"), [(1, 1), (50, 3)])
def test_replay_emits_each_row_once_without_buffering_in_memory(
    spark, land, warehouse, n_events, n_batches
):
    landing = land(
        app_events=[
            make_event(f"{n:02}", at=f"04-20 10:{n:02}") for n in range(n_events)
        ]
    )
    batches = []
    stream = replace(
        events.event_counts,
        store=lambda batch: batches.append(rows(batch.rows, "user_pseudo_id")),
    )
    stages = collect_stage_metrics(
        spark, lambda: stream.replay(landing, warehouse, Run())
    )
    assert {
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    } == {0}
    assert len(batches) == n_batches and sorted(sum(batches, [])) == [
        (f"{n:02}",) for n in range(n_events)
    ]

"""Tests for the JSON page, delimited file and event shard readers."""

import csv
import gzip
import io
import random

import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse import DateRange, Landing, Run
from tallyhouse.operators import store
from tallyhouse.plans import loads
from tallyhouse.sources.delimited import parse_csv_records
from tallyhouse.sources.event_shards import (
    select_latest_shard,
    read_event_shards,
    shards,
    write_event_shards,
)
from tallyhouse.sources.json_pages import read_json_pages, parse_valid_responses
from tests.builders import make_ad_page, day, make_event, segment, make_studio_file
from tests.support import get_physical_plan, rows


def test_rejects_malformed_json_and_failed_responses(land):
    # These test bodies are deliberately malformed.
    malformed_bodies = [
        None,
        "",
        '{"data":[{"n":1},{"n":',
        '{"data":[]} x',
        '{"data":[]}]',
        "{},{}",
        "{'data':[]}",
        "NaN",
    ]
    pages = [make_ad_page("meta", body) for body in malformed_bodies] + [
        make_ad_page("meta", [{"n": 1}], status=429)
    ]
    records_df = read_json_pages(
        land(ad_pages=pages).read("ad_pages"), "'data'", "n: string"
    )
    assert rows(records_df, "fault", "record") == [("failed", None)] + [
        ("unreadable", None)
    ] * len(malformed_bodies)


def test_schema_mismatch_does_not_affect_other_fields_or_records(land):
    body = '{"data":[{"n":2.67499999999999999999,"o":5},7,{"n":1,"n":"last","o":{"k":12345678901234567890}}]}'
    pages_df = land(ad_pages=[make_ad_page("meta", body)]).read("ad_pages")
    records_df = read_json_pages(pages_df, "'data'", "n: string, o: struct<k: string>")
    assert rows(records_df, "record_no", "record.n", "record.o.k") == [
        (1, "2.67499999999999999999", None),
        (2, None, None),
        (3, "last", "12345678901234567890"),
    ]


def test_oversized_valid_body_raises(spark):
    body_expr = """'{"data":[' || repeat('"' || repeat('x', 10000000 + int(id)) || '",', 14) || '0]}'"""
    page_df = spark.range(1, numPartitions=1).selectExpr(
        "200 AS http_status", f"{body_expr} AS body"
    )
    with pytest.raises(SparkRuntimeException, match="too large to parse"):
        parse_valid_responses(page_df, "'data'", "array<string>").count()


def test_csv_round_trip(land):
    rng = random.Random(2)
    tokens = ["a", '"', '""', ",", "\n", "\r\n", " ", "\U0001f33f"]
    records = [
        ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in "xy"]
        for _ in range(400)
    ]
    records.append(['say ""' * 50_000, "long"])
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["Y, really", "X"], *records])
    files_df = land(
        studio_files=[make_studio_file("any.csv", "\ufeff" + buffer.getvalue())]
    ).read("studio_files")
    parsed_df = parse_csv_records(
        files_df, [], {"x": "X", "y": "Y, really", "z": "Absent"}
    )
    expected = [
        (record_no, x.strip() or None, y.strip() or None, None)
        for record_no, (y, x) in enumerate(records, 1)
    ]
    assert rows(parsed_df, "record_no", "x", "y", "z") == expected


def test_each_segment_is_parsed_with_its_own_header(land):
    segments = [
        segment("", " Units |Date|Counts|Counts", "1|2025-04-19|2| ", " | ", '9|"x'),
        segment("Date|Apple ID\r", "2025-04-20|8|extra\r"),
    ]
    parsed_df = store.report_rows(
        land(store_segments=segments).read("store_segments"), app_id="7"
    )
    assert rows(parsed_df, "report_date", "row_no", "units", "app_id", "own_app") == [
        ('"x', 2, "", None, True),
        ("2025-04-19", 1, "", None, True),
        ("2025-04-20", 1, None, "8", False),
    ]


def test_gzip_files_and_table_rows_are_combined_into_one_instance(land, tmp_path):
    landing = land(store_segments=[segment("Date|Counts", "2025-04-20|1")])
    partition_path = "report_name=App Downloads/report_position=1/processing_date=2025-04-21/instance_no=1"
    folder = tmp_path / "landing" / "store_segments" / partition_path
    folder.mkdir(parents=True)
    (folder / "a.tsv.gz").write_bytes(
        gzip.compress("Date\tCity\tUnits\n2025-04-20\tZo\u00eb\t20\n".encode())
    )
    (folder / "b.tsv.gz").write_bytes(
        gzip.compress(b"Counts\tDate\r\n300\t2025-04-20\r\n")
    )
    assert rows(loads.store_daily.batch(landing, Run()), "date", "downloads") == [
        (day("04-20"), 321)
    ]


def test_loads_studio_exports_from_folder_and_skips_missing_export(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "studio_files" / "channel_id=007"
    folder.mkdir(parents=True)
    (folder / "Chart data.csv").write_text(
        'Content,Video title\r\nv1,"two\nlines"\r\n', encoding="utf-8-sig"
    )
    landing = Landing(spark, str(tmp_path))
    loads.studio_chart(landing, warehouse, Run())
    stored_df = warehouse[loads.studio_chart.spec].read()
    assert rows(stored_df, "channel_id", "period", "video_id", "video_title") == [
        ("007", "", "v1", "two\nlines")
    ]
    assert loads.studio_totals(landing, warehouse, Run()).rows == 0


def test_reexported_shard_overwrites_only_its_own_partition(spark, land, tmp_path):
    events_df = land(
        app_events=[
            make_event("old"),
            make_event("new", properties=[("plan", "free")]),
            make_event("other day", at="04-21 10:00"),
            make_event("other kind", kind="intraday"),
        ]
    ).read("app_events")
    archive_path = str(tmp_path / "archive")
    write_event_shards(events_df.filter("user_pseudo_id != 'new'"), archive_path)
    write_event_shards(events_df.filter("user_pseudo_id = 'new'"), archive_path)

    stored_df = read_event_shards(spark, archive_path)
    assert rows(stored_df, *events_df.columns) == rows(
        events_df.filter("user_pseudo_id != 'old'")
    )
    shard_df = shards(stored_df, "final", DateRange(day("04-21"), day("04-21")))
    assert rows(shard_df, "user_pseudo_id") == [("other day",)]
    assert "DataFilters: []" in get_physical_plan(
        shard_df
    ) and "PartitionFilters: [isnotnull" in get_physical_plan(shard_df)


def test_latest_shard(land):
    events_df = land(
        app_events=[
            make_event("early", at="03-01 10:00", kind="intraday"),
            make_event("final", at="04-10 10:00"),
            make_event("provisional", at="04-10 10:00", kind="intraday"),
            make_event("newer", at="04-11 10:00", kind="intraday"),
        ]
    ).read("app_events")
    users_by_date = {
        target_date: [
            user
            for (user,) in rows(
                select_latest_shard(events_df, day(target_date)), "user_pseudo_id"
            )
        ]
        for target_date in ("03-31", "04-01", "04-10", "04-30")
    }
    assert users_by_date == {
        "03-31": ["early"],
        "04-01": [],
        "04-10": ["final"],
        "04-30": ["newer"],
    }

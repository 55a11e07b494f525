"""Report files produce the same rows as table inputs, and large files are never fully loaded into memory."""

import csv
import gzip
import io
import os
import random
from pathlib import Path
from urllib.parse import quote

import pytest

from tallyhouse import DateRange, Landing, Run
from tallyhouse.operators import store
from tallyhouse.plans import loads
from tallyhouse.sources import report_files, small_files
from tallyhouse.sources.delimited import parse_csv_records
from tests.builders import day, segment, make_studio_file
from tests.hostile import FuzzInputGenerator
from tests.support import get_physical_plan, rows, count_read_and_shuffled_rows


@pytest.fixture
def land_files(spark, tmp_path):
    """Like ``land``, but write each input row as a report file in a partition directory."""
    root = tmp_path / "as files"

    def write_file(source, row, partition_keys, name, data):
        folder = root.joinpath(
            source,
            *(
                f"{key}={quote(str(row[key]), safe=' +[]*')}"
                for key in partition_keys.split()
            ),
        )
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(data)

    def add_files(store_segments=(), studio_files=(), zipped=True):
        for row in store_segments:
            data = (row["body"] or "").encode()
            name = f"segment_id={row['segment_id']}.tsv"
            file = (f"{name}.gz", gzip.compress(data)) if zipped else (name, data)
            write_file(
                "store_segments",
                row,
                "report_name report_position processing_date instance_no",
                *file,
            )
        for row in studio_files:
            write_file(
                "studio_files",
                row,
                "channel_id fetched_at file_id",
                row["file_name"],
                row["body"].encode(),
            )
        return Landing(spark, str(root))

    return add_files


@pytest.mark.parametrize("broadcast_headers", [0, report_files.BROADCAST_HEADERS])
def test_fuzzed_segments_match_between_file_and_table_inputs(
    land, land_files, monkeypatch, broadcast_headers
):
    monkeypatch.setattr(report_files, "BROADCAST_HEADERS", broadcast_headers)
    edge_case_lines = (
        "\xa0",
        "Date|Counts\r",
        "Date|Counts\r",
        "2025-04-20|1\r2",
        " ",
        '2025-04-20|"3',
    )
    segments = [
        *FuzzInputGenerator(1).store_segments(),
        segment(*edge_case_lines, name="a/b: 100% [App Downloads*] + é", position=99),
    ]
    input_dfs = [
        make_landing(store_segments=segments).read("store_segments")
        for make_landing in (land, land_files)
    ]
    for transform in (
        store.report_rows,
        store.read_instances,
        lambda df, app_id: store.header_drift(df),
    ):
        table_rows, file_rows = (rows(transform(df, "70042")) for df in input_dfs)
        assert file_rows == table_rows != []


def test_large_file_is_read_by_line_across_tasks_without_shuffle(spark, land_files):
    session = spark.newSession()
    lines = [f"2025-04-20|{i}" for i in range(1, 20_001)]
    session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    root = land_files(
        [segment(*40_000 * [""], "Date|Counts", *lines)], zipped=False
    ).root
    segments_df = Landing(session, root).read("store_segments")
    counts = []

    def collect_counts():
        parsed_df = store.report_rows(segments_df, None).selectExpr(
            "row_no", "units", "spark_partition_id() AS task"
        )
        counts.extend(
            parsed_df.selectExpr(
                "count(*)", "count_if(row_no = units)", "max(task) - min(task) > 5"
            ).first()
        )

    rows_read, rows_shuffled = count_read_and_shuffled_rows(session, collect_counts)
    assert (
        counts == [20_000, 20_000, True] and rows_read > 20_000 and rows_shuffled < 200
    )
    assert "content" not in get_physical_plan(segments_df).partition("ReadSchema")[2]


def test_opens_only_files_of_selected_instances(land_files):
    selected_segment = segment("Date|Counts", "2025-04-20|5")
    landing = land_files(
        [
            selected_segment,
            segment(instance=2),
            segment(processed="04-19"),
            segment(name="App Crashes"),
        ]
    )
    for file in Path(landing.root).rglob("*.gz"):
        if file.name != f"segment_id={selected_segment['segment_id']}.tsv.gz":
            # Deliberately corrupt the file so that the load fails if it is opened.
            file.write_bytes(b"not gzip")
    batch_df = loads.store_daily.batch(
        landing, Run(report_days=DateRange(day("04-20")))
    )
    assert rows(batch_df, "downloads") == [(5,)]


def test_file_outside_partition_layout_raises(spark, tmp_path):
    (tmp_path / "store_segments").mkdir()
    (tmp_path / "store_segments" / "stray.tsv").write_text("Date\tCounts\n")
    with pytest.raises(Exception, match="stray.tsv lies in no folder report_"):
        loads.store_daily.batch(Landing(spark, str(tmp_path)), Run()).collect()


def test_csv_files_round_trip_with_bom_quoted_newlines_and_reordered_headers(
    land, land_files
):
    rng, exports, expected = random.Random(2), [], []
    tokens = ["a", '"', '""', ",", "\n", "\r\n", "\r", " ", "\\", "#", "\U0001f33f"]
    for file_index in range(24):
        header = rng.sample(
            ["X", "Y, really", *(f"other {n}" for n in range(file_index**2 // 2))],
            2 + file_index**2 // 2,
        )
        header = ["X"] if file_index % 6 == 5 else header
        records = [
            {name: "".join(rng.choices(tokens, k=rng.randint(0, 5))) for name in header}
            for _ in range(40)
        ]
        records = [record for record in records if record != {"X": "\r"}]
        records[7]["X"] = 'say "",\n' * 300_000 if file_index == 3 else "plain"
        buffer = io.StringIO()
        csv_options = {
            "lineterminator": "\r\n",
            "quoting": csv.QUOTE_ALL if file_index % 4 < 2 else csv.QUOTE_MINIMAL,
        }
        writer = csv.DictWriter(
            buffer,
            header,
            **csv_options | ({"lineterminator": "\n"} if file_index % 8 < 2 else {}),
        )
        writer.writeheader()
        for record in records:
            writer.writerow(record)
            buffer.write(rng.choice(["", "", "\n", "\r\n"]))
        exports.append(
            make_studio_file(
                "any.csv",
                "\ufeff" * (file_index % 2) + buffer.getvalue().rstrip("\r\n"),
            )
        )
        cells = (
            [record.get(name, "").strip() or None for name in ("X", "Y, really")]
            for record in records
        )
        expected += [
            (exports[-1]["file_id"], record_no, x, y)
            for record_no, (x, y) in enumerate(cells, 1)
        ]

    input_dfs = (
        make_landing(studio_files=exports).read("studio_files")
        for make_landing in (land, land_files)
    )
    table_df, files_df = (
        parse_csv_records(df, ["file_id"], {"x": "X", "y": "Y, really"})
        for df in input_dfs
    )
    assert rows(files_df.drop("row")) == expected
    assert rows(files_df.filter("y IS NOT NULL")) == rows(
        table_df.filter("y IS NOT NULL")
    )


@pytest.mark.parametrize(
    "load", [loads.studio_totals, loads.studio_chart, loads.studio_video_stats]
)
def test_fuzzed_export_files_match_table_input_regardless_of_mtime(
    land, land_files, load
):
    exports = [
        *FuzzInputGenerator(1).studio_files(),
        *(make_studio_file("Totals.csv", body) for body in ("", "\ufeff", "\r\n")),
    ]
    file_landing = land_files(studio_files=exports)
    for timestamp, file in enumerate(Path(file_landing.root).rglob("*.csv")):
        os.utime(file, (timestamp, timestamp))
    assert (
        rows(load.batch(file_landing, Run()))
        == rows(load.batch(land(studio_files=exports), Run()))
        != []
    )


def test_small_files_are_listed_and_read_in_tasks_without_spark_file_source(
    land_files, monkeypatch
):
    segments = [segment("Date|Counts", f"2025-04-20|{i}") for i in range(200)]
    landing = land_files(
        segments, [make_studio_file("Totals.csv", "Date,Engaged views\n2025-04,7")]
    )
    monkeypatch.setattr(
        type(landing.spark.read),
        "load",
        lambda *_, **__: pytest.fail("a file source was opened"),
    )
    parsed_df = store.report_rows(landing.read("store_segments"), None).selectExpr(
        "units", "spark_partition_id() AS task"
    )
    assert rows(parsed_df, "sum(int(units))", "count(DISTINCT task) > 1") == [
        (sum(range(200)), True)
    ]
    assert rows(loads.studio_totals.batch(landing, Run()), "engaged_views") == [(7,)]


@pytest.mark.parametrize("reachable", [True, False])
def test_small_and_large_files_in_same_folder_are_read_once_on_any_file_system(
    land_files, monkeypatch, reachable
):
    monkeypatch.setattr(report_files, "SMALL_FILE_BYTES", 100)
    monkeypatch.setattr(small_files, "is_reachable", lambda root: reachable)
    name = "a/b: 100% [App Downloads*] + é"
    segments = [
        segment("\ufeffCounts|Date", *n_lines * ["1|2025-04-20"], name=name)
        for n_lines in (1, 2, 50)
    ]
    exports = [
        make_studio_file("any.csv", "\ufeffX,Y\r\n" + n_records * '"a,""\nb",c\r\n')
        for n_records in (1, 30)
    ]
    landing = land_files(segments, exports, zipped=False)
    file = next(Path(landing.root).rglob("*.tsv"))
    for hidden_name in (".copy.tsv", "_copy.tsv", "copy.tsv._COPYING_"):
        file.with_name(hidden_name).write_bytes(file.read_bytes())
    file.with_name("empty.tsv.gz").touch()

    assert rows(landing.read("store_segments"), "report_name") == 3 * [(name,)]
    assert rows(
        store.report_rows(landing.read("store_segments"), None), "units"
    ) == 53 * [("1",)]
    assert rows(
        parse_csv_records(landing.read("studio_files"), ["file_id"], {"x": "X"}), "x"
    ) == 31 * [('a,"\nb',)]


def test_file_system_unsupported_by_arrow_falls_back_to_spark(tmp_path):
    assert small_files.is_reachable(
        f"file:{tmp_path}"
    ) and not small_files.is_reachable("unknown://store/reports")

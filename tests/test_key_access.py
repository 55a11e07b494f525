"""Tests for file pruning and shuffle volume in lookups, upserts and reads of large layered tables."""

import random
import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse import DateRange, Warehouse
from tallyhouse.files import Folder
from tallyhouse.operators.rows import create_literal_df
from tallyhouse.warehouse import layers, versions
from tallyhouse.warehouse.spec import (
    Precedence,
    ConflictPolicy,
    TableSpec,
    metrics,
    optional,
    required,
)
from tallyhouse.warehouse.table import BatchValidationError
from tests.builders import day
from tests.support import rows, count_read_and_shuffled_rows
from tests.test_warehouse import APRIL, FIRST, MARCH, SECOND, SPEC, make_pages_batch

BASE, UPPER = range(60_000), range(55_000, 63_000)


@pytest.fixture
def strict(spark, tmp_path, monkeypatch):
    """Return a scaled-down warehouse with a few thousand rows per bucket and broadcasts capped at a few hundred keys."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    monkeypatch.setattr(layers, "SHARED_JOIN_BYTES", 8 << 10)
    return Warehouse(session, str(tmp_path / "warehouse"), bucket_bytes=300_000)


@pytest.fixture(params=["date", None])
def layered(strict, request):
    """Return a two-layer table whose upper layer is also bucketed and far exceeds the broadcast threshold."""
    table = strict[replace(SPEC, dated_by=request.param)]
    for hits, page_ids in enumerate([BASE, UPPER]):
        table.upsert(make_pages_batch(strict.spark, page_ids, hits), FIRST)
    assert [(part.layer, part.buckets) for part in table.parts()] == [(0, 32), (1, 4)]
    return table


def test_single_key_access_reads_one_bucket_per_layer_and_shuffles_only_matching_rows(
    strict, layered
):
    spark = strict.spark
    for page_id, expected_hits in {
        7: [(0,)],
        57_000: [(1,)],
        62_000: [(1,)],
        99_999: [],
    }.items():
        result_df = layered.lookup(
            make_pages_batch(spark, range(page_id, page_id + 1), 0)
        )
        assert (
            rows(result_df, "hits") == expected_hits
            and len(result_df.inputFiles()) == 2
        )

    rows_read, rows_shuffled = count_read_and_shuffled_rows(
        spark,
        lambda: layered.upsert(
            make_pages_batch(spark, range(57_000, 57_001), 2), SECOND
        ),
    )
    assert rows_read < 1.1 * (len(BASE) / 32 + len(UPPER) / 4) and rows_shuffled <= 5
    assert rows(
        layered.lookup(make_pages_batch(spark, range(56_999, 57_001), 0)), "hits"
    ) == [(1,), (2,)]
    assert spark.catalog.listTables() == []


def test_full_scan_and_bulk_upsert_do_not_shuffle_base_layer(strict, layered):
    spark, counts = strict.spark, []
    _, rows_shuffled = count_read_and_shuffled_rows(
        spark, lambda: counts.extend(rows(layered.read().groupBy("hits").count()))
    )
    assert counts == [(0, 55_000), (1, 8_000)] and rows_shuffled < 1.1 * len(UPPER)

    _, rows_shuffled = count_read_and_shuffled_rows(
        spark,
        lambda: layered.upsert(
            make_pages_batch(spark, range(54_500, 55_500), 2), SECOND
        ),
    )
    assert rows_shuffled < len(UPPER)
    assert rows(layered.read().groupBy("hits").count()) == [
        (0, 54_500),
        (1, 7_500),
        (2, 1_000),
    ]


def test_each_partition_merges_layers_using_its_own_buckets(strict):
    table, spark = strict[SPEC], strict.spark
    for date, size in ((MARCH, 12_000), (APRIL, 30_000)):
        table.upsert(make_pages_batch(spark, range(size), 0, date), FIRST)
    table.upsert(
        make_pages_batch(spark, range(2_000), 1, MARCH).union(
            make_pages_batch(spark, range(1_000), 1)
        ),
        SECOND,
    )
    totals_df = table.read().groupBy("date").agg(F.count("*"), F.sum("hits"))
    assert count_read_and_shuffled_rows(spark, totals_df.collect)[1] < 3_100
    assert rows(totals_df) == [(MARCH, 12_000, 2_000), (APRIL, 30_000, 1_000)]


@pytest.mark.parametrize("warehouse", [{"bucket_bytes": 20_000}], indirect=True)
def test_upserts_and_lookups_stay_correct_as_bucket_count_grows(spark, warehouse):
    table, rng, expected = warehouse[SPEC], random.Random(5), {}
    for hits, size in enumerate([60, 900, 3, 150, 20, 2_500, 400, 1, 40]):
        start, date = rng.randrange(2_000), rng.choice([MARCH, APRIL, APRIL])
        table.upsert(
            make_pages_batch(spark, range(start, start + size), hits, date), FIRST
        )
        expected |= {
            (date, str(page_id)): hits for page_id in range(start, start + size)
        }
        lookup_keys = [*rng.sample(sorted(expected), 2), (date, str(start))]
        keys_df = create_literal_df(
            spark, {"date": "date", "page": "string"}, lookup_keys
        )
        assert rows(table.lookup(keys_df), "date", "page", "hits") == sorted(
            {(*key, expected[key]) for key in lookup_keys}
        )
    assert len({part.buckets for part in table.parts()}) > 2
    for _ in range(2):
        assert rows(table.read(), "date", "page", "hits") == sorted(
            (*key, hits) for key, hits in expected.items()
        )
        table.compact()
    assert [part.layer for part in table.parts()] == [0, 0]


def test_lookup_handles_duplicate_null_and_invalid_keys(spark, warehouse):
    table = warehouse[SPEC]
    lookup_keys = [
        ("2025-04-01", 1),
        ("2025-04-01", 1),
        ("2025-04-01", None),
        (None, 2),
        ("soon", 2),
        ("2025-04-02", 2),
    ]
    keys_df = create_literal_df(
        spark, {"date": "string", "page": "int"}, lookup_keys
    ).withColumn("hits", F.lit("mine"))
    assert rows(table.lookup(keys_df)) == []
    table.upsert(make_pages_batch(spark, range(3), 5), FIRST)
    assert rows(table.lookup(keys_df), "page", "hits") == [("1", 5)]
    assert (
        table.lookup(keys_df).columns == table.read().columns
        and rows(table.lookup(keys_df.limit(0))) == []
    )
    with pytest.raises(ValueError, match="needs .'date'."):
        table.lookup(keys_df.drop("date"))


@pytest.mark.parametrize(
    "warehouse", [{"period": "day"}, {"period": "month"}], indirect=True
)
def test_fetch_prunes_partitions_by_date_predicate(spark, warehouse):
    def get_scanned_and_returned_months(*args, **kwargs):
        result_df = table.fetch(*args, **kwargs)
        scanned_months = sorted(
            int(re.search(r"period=2025-(\d\d)", file)[1])
            for file in result_df.inputFiles()
        )
        return scanned_months, [date.month for (date,) in rows(result_df, "date")]

    table = warehouse[SPEC]
    dates = [day("02-28"), MARCH, APRIL]
    table.upsert(
        create_literal_df(
            spark, {"date": "date", "page": "string"}, [(date, "a") for date in dates]
        ),
        FIRST,
    )
    assert get_scanned_and_returned_months("date = '2025-03-31'") == ([3], [3])
    assert (
        get_scanned_and_returned_months(F.col("date").isin(dates[::2]))
        == get_scanned_and_returned_months("month(`DATE`) != 3")
        == ([2, 4], [2, 4])
    )
    assert get_scanned_and_returned_months("page = 'a'", days=DateRange(MARCH)) == (
        [3, 4],
        [3, 4],
    )
    assert get_scanned_and_returned_months("date > '2026-01-01'") == ([], [])
    assert get_scanned_and_returned_months("date = '2025-03-31' OR hits = 0") == (
        [2, 3, 4],
        [2, 3, 4],
    )
    assert get_scanned_and_returned_months("date = '2025-03-31' OR rand(1) < 1e-9") == (
        [2, 3, 4],
        [3],
    )
    assert get_scanned_and_returned_months(
        "page = 'a' AND date BETWEEN '2025-03-01' AND '2025-03-31' AND rand(1) < 2"
    ) == ([3], [3])
    assert get_scanned_and_returned_months(
        (F.col("date") >= MARCH) & F.col("note").isNull() & (F.col("hits") == 0)
    ) == ([3, 4], [3, 4])
    assert get_scanned_and_returned_months(
        "NOT (date = '2025-03-31' AND page IS NULL)"
    ) == ([2, 3, 4], [2, 3, 4])
    assert get_scanned_and_returned_months(
        "date < created_at AND page != 'date AND false'"
    ) == ([2, 3, 4], [2, 3, 4])


def test_upsert_into_large_table_handles_special_character_and_non_utf8_keys(
    spark, warehouse
):
    table = warehouse[SPEC]
    # The second group contains synthetic bytes that are not valid UTF-8.
    key_groups = [
        [b"", b"it's", b"a\\n${b}", "\U0001f33f\0".encode(), 300 * b"x"],
        [b"\xff1", b"plain"],
    ]

    def make_batch(keys, hits):
        hex_keys_df = create_literal_df(
            spark,
            {"date": "date", "page": "string"},
            [(APRIL, key.hex()) for key in keys],
        )
        return hex_keys_df.selectExpr(
            "date", "string(unhex(page)) AS page", f"{hits}L AS hits"
        )

    table.upsert(
        make_pages_batch(spark, BASE, 0).unionByName(
            make_batch(sum(key_groups, []), 0), allowMissingColumns=True
        ),
        FIRST,
    )
    for keys in key_groups:
        table.upsert(make_batch(keys, 1), SECOND)
    assert rows(
        table.read(), "count(*)", "sum(hits)", "count(DISTINCT created_at)"
    ) == [(len(BASE) + 7, 7, 1)]


def test_single_column_key_enables_bucket_pruning_and_shuffle_free_joins(strict):
    spark = strict.spark
    table = strict[replace(SPEC, key=("page",), dated_by=None)]
    table.upsert(make_pages_batch(spark, BASE, 0), FIRST)
    result_df = table.fetch("page = '7' AND hits = 0")
    assert count_read_and_shuffled_rows(spark, result_df.collect)[0] < 1.1 * len(
        BASE
    ) / 32 and rows(result_df, "page") == [("7",)]
    assert (
        count_read_and_shuffled_rows(
            spark, table.read().join(table.read(), "page").count
        )[1]
        <= 32
    )


def test_unpartitioned_table_skips_superseded_versions(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    table_dir = Folder(spark, str(tmp_path))
    checked_paths = []
    for version in range(1, 301):
        version_dir = (
            tmp_path
            / f"version={version}{rng.choice(['', '-0-8', '-1', '-1-2', '-2', '-2', '-3', '-3'])}"
        )
        version_dir.mkdir()
        if version % 5:
            (version_dir / "_SUCCESS").touch()
        if version % 23 == 0:
            assert versions.list_current_layers(
                table_dir
            ) == versions.list_current_parts(table_dir)

    def spy_exists(folder, original_exists=Folder.exists):
        checked_paths.append(folder.path)
        return original_exists(folder)

    monkeypatch.setattr(Folder, "exists", spy_exists)
    assert (
        versions.list_current_layers(table_dir)
        == versions.list_current_parts(table_dir)
        and len(checked_paths) < 8
    )


def test_snapshot_is_read_only_and_isolated_from_later_upserts(spark, warehouse):
    warehouse[SPEC].upsert(make_pages_batch(spark, range(1), 1), FIRST)
    snapshot = warehouse.snapshot([SPEC])
    warehouse[SPEC].upsert(make_pages_batch(spark, range(1), 2), SECOND)
    assert [rows(source[SPEC].read(), "hits") for source in (snapshot, warehouse)] == [
        [(1,)],
        [(2,)],
    ]
    with pytest.raises(ValueError, match="reading only"):
        snapshot[SPEC].upsert(make_pages_batch(spark, range(1), 3), SECOND)


def test_append_requires_insert_only_table(spark, warehouse):
    insert_only_table = warehouse[replace(SPEC, name="seen", insert_only=True)]
    batch_df = make_pages_batch(spark, range(1), 1)
    for unsupported_write in (insert_only_table.upsert, warehouse[SPEC].append):
        with pytest.raises(ValueError, match="append|upsert"):
            unsupported_write(batch_df, FIRST)
    with pytest.raises(BatchValidationError, match="duplicate_key"):
        insert_only_table.append(batch_df.union(batch_df), FIRST)
    assert not Path(warehouse.root).exists()


def test_losing_conflict_row_keeps_its_values_and_gets_defaults_for_new_columns(
    spark, warehouse
):
    spec = TableSpec(
        "offers",
        key=("id",),
        fields=(
            *required("string", "id", "shop"),
            *optional("string", "note"),
            *metrics("int", "bid"),
        ),
        precedence=(Precedence(optional("int", "fetch")),),
        rivalry=ConflictPolicy("shop", won_by=("bid", "shop")),
    )
    evolved_spec = spec.add_columns(*required("string", "unit", default="each"))

    def upsert_and_read(spec, *records, **extra_columns):
        column_types = {
            "id": "int",
            "shop": "string",
            "fetch": "int",
            "bid": "int",
        } | extra_columns
        warehouse[spec].upsert(create_literal_df(spark, column_types, records), FIRST)
        return rows(warehouse[spec].read().drop("id", "created_at"))

    assert upsert_and_read(
        spec, (1, "a", 1, 5, "of a"), (1, "b", 1, 9, "of b"), note="string"
    ) == [("b", "of b", 9)]
    assert upsert_and_read(evolved_spec, (1, "b", 2, 3), (1, "a", 0, 1)) == [
        ("a", "of a", 5, "each")
    ]
    with pytest.raises(BatchValidationError, match="duplicate_key"):
        upsert_and_read(evolved_spec, (1, "a", 3, 1), (1, "a", 4, 1))

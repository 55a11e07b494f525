"""Tests for keyed tables: upserts, batch validation, crash recovery and schema evolution."""

import random
import shutil
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import DateRange
from tallyhouse.operators.rows import create_literal_df
from tallyhouse.warehouse import versions
from tallyhouse.warehouse.changes import change_log_spec, count_net_changes
from tallyhouse.warehouse.spec import TableSpec, metrics, optional, required
from tallyhouse.warehouse.table import BatchValidationError
from tallyhouse.warehouse.validation import conform_to_schema
from tests.builders import day, utc_timestamp, naive_timestamp
from tests.support import rows

SPEC = TableSpec(
    "visits",
    key=("date", "page"),
    dated_by="date",
    fields=(
        *required("date", "date"),
        *required("string", "page"),
        *optional("string", "note"),
        *metrics("bigint", "hits"),
    ),
)
TYPES = {field.name: field.type for field in SPEC.fields}
MARCH, APRIL = day("03-31"), day("04-01")
FIRST = utc_timestamp("05-01")
SECOND = utc_timestamp("05-02")


@pytest.fixture
def batch(spark):
    """Build a batch with the key columns plus ``value_columns``; keyword arguments override column types."""

    def make_batch(value_columns, *records, **type_overrides):
        columns = ["date", "page", *value_columns.split()]
        return create_literal_df(
            spark, {name: (TYPES | type_overrides)[name] for name in columns}, records
        )

    return make_batch


def list_table_files(table):
    return set(Path(table.folder.path).rglob("*"))


def test_upsert_updates_only_provided_columns(warehouse, batch):
    table = warehouse[SPEC]
    table.upsert(batch("note hits", (APRIL, "a", "x", 1), (APRIL, "b", "y", 2)), FIRST)
    table.upsert(batch("note", (APRIL, "a", None), (APRIL, "c", "z")), SECOND)
    assert rows(table.read()) == [
        (APRIL, "a", None, 1, naive_timestamp("05-01")),
        (APRIL, "b", "y", 2, naive_timestamp("05-01")),
        (APRIL, "c", "z", 0, naive_timestamp("05-02")),
    ]


@pytest.mark.parametrize(
    ("dated_by", "period"), [("date", "month"), ("date", "day"), (None, "month")]
)
def test_random_upserts_match_dict_reference_model(warehouse, batch, dated_by, period):
    rng, expected = random.Random(3), {}
    table = replace(warehouse, period=period)[replace(SPEC, dated_by=dated_by)]
    keys = [
        (day(f"0{month}-1{n}"), page)
        for month in "123"
        for n in "01"
        for page in ("a", "A", "")
    ]
    for columns in (["note", "hits"], ["hits"], ["note"], []):
        values = {
            key: {"note": rng.choice([None, "n"]), "hits": rng.randint(1, 9)}
            for key in keys
        }
        updates = {
            key: {name: values[key][name] for name in columns}
            for key in rng.sample(keys, 6)
        }
        table.upsert(
            batch(
                " ".join(columns),
                *((*key, *row.values()) for key, row in updates.items()),
            ),
            FIRST,
        )
        for key, row in updates.items():
            expected[key] = expected.get(key, {"note": None, "hits": 0}) | row
    assert rows(table.read(), *SPEC.columns) == [
        (*key, *expected[key].values()) for key in sorted(expected)
    ]


def test_upsert_can_treat_null_as_omitted(warehouse, batch):
    table = warehouse[SPEC]
    table.upsert(batch("hits", (APRIL, "a", 1), (APRIL, "b", 2)), FIRST)
    updates_df = batch("hits", (APRIL, "a", None), (APRIL, "b", 5), (APRIL, "c", None))
    table.upsert(updates_df, SECOND, unsent_if_null=["hits"])
    assert rows(table.read(), "page", "hits") == [("a", 1), ("b", 5), ("c", 0)]


def test_upsert_ignores_stale_records(warehouse, batch):
    table = warehouse[SPEC]
    table.upsert(
        batch("note hits", (APRIL, "a", "first", 5), (APRIL, "b", "first", 5)), FIRST
    )
    updates_df = batch("note hits", (APRIL, "a", "stale", 4), (APRIL, "b", "fresh", 6))
    table.upsert(updates_df, SECOND, newer_by=["hits"])
    assert rows(table.read(), "page", "note") == [("a", "first"), ("b", "fresh")]


@pytest.mark.parametrize(
    ("sent", "records", "types", "fault"),
    [
        ("hits", [(APRIL, "b", 1), (APRIL, "b", 1)], {}, "duplicate_key"),
        ("hits", [(APRIL, "b", None)], {}, "missing_value"),
        ("hits", [(None, "b", 1)], {}, "missing_value"),
        ("hits", [(APRIL, "b", "12d")], {"hits": "string"}, "bad_number"),
        ("hits", [(APRIL, "b", 1e30)], {"hits": "double"}, "overflow"),
        ("hits", [("2025-02-30", "b", 1)], {"date": "string"}, "bad_date"),
        ("hitz", [(APRIL, "b", 1)], {"hitz": "bigint"}, "unknown column hitz"),
    ],
)
def test_invalid_batch_is_rejected_atomically(
    warehouse, batch, sent, records, types, fault
):
    table = warehouse[SPEC]
    table.upsert(batch("hits", (APRIL, "a", 1)), FIRST)
    files_before = list_table_files(table)
    with pytest.raises(BatchValidationError) as exc_info:
        table.upsert(batch(sent, *records, **types), SECOND)
    assert exc_info.value.faults == {fault: 1}
    assert list_table_files(table) == files_before


def test_empty_batch_writes_nothing(warehouse, batch):
    table = warehouse[SPEC]
    assert table.upsert(batch("hits"), FIRST).rows == 0
    assert not table.folder.exists()
    assert rows(table.read()) == []


def test_only_affected_partitions_are_rewritten_or_read(warehouse, batch):
    table = warehouse[SPEC]
    table.upsert(batch("hits", (MARCH, "a", 1), (APRIL, "a", 2)), FIRST)
    march_files = table.read(DateRange(end=MARCH)).inputFiles()
    snapshot_df = table.read()
    result = table.upsert(batch("hits", (APRIL, "a", 3)), SECOND)

    assert result.periods == {"2025-04"}
    assert (
        len(march_files) == 1
        and table.read(DateRange(MARCH, MARCH)).inputFiles() == march_files
    )
    assert rows(snapshot_df, "hits") == [(1,), (2,)]
    assert warehouse.superseded_folders() == [
        f"{table.folder.path}/version=1/period=2025-04"
    ]


def test_removing_superseded_folders_preserves_table_data(warehouse, batch):
    table = warehouse[SPEC]
    table.upsert(batch("hits", (MARCH, "a", 1), (APRIL, "a", 2)), FIRST)
    for page in "bc":
        table.upsert(batch("hits", (APRIL, page, 3)), SECOND)
    rows_before = rows(table.read())
    superseded = warehouse.superseded_folders()

    assert superseded == [
        f"{table.folder.path}/{part}"
        for part in ("version=1/period=2025-04", "version=2")
    ]
    for folder in superseded:
        shutil.rmtree(folder)
    assert rows(table.read()) == rows_before
    assert warehouse.superseded_folders() == []


def make_pages_batch(spark, page_ids, hits, date=APRIL):
    """Build a batch with rows wide enough that file size scales with row count."""
    columns = (
        f"DATE'{date}' AS date",
        "string(id) AS page",
        "sha2(string(id), 512) AS note",
        f"{hits}L AS hits",
    )
    return spark.range(page_ids.start, page_ids.stop, numPartitions=1).selectExpr(
        *columns
    )


def count_rows_written(table, batch_df):
    before = list_table_files(table)
    table.upsert(batch_df, SECOND)
    return sum(
        pq.read_metadata(file).num_rows
        for file in list_table_files(table) - before
        if file.suffix == ".parquet"
    )


@pytest.mark.parametrize("dated_by", ["date", None])
def test_small_batches_defer_table_rewrite_until_compaction_threshold(
    spark, warehouse, dated_by
):
    table = warehouse[replace(SPEC, dated_by=dated_by)]
    expected = {}
    rows_written = []
    batches = [
        range(20_000),
        range(7, 8),
        range(19_500, 20_500),
        range(19_999, 20_000),
        range(7, 9),
        range(6_000),
    ]
    for hits, page_ids in enumerate(batches):
        rows_written.append(
            count_rows_written(table, make_pages_batch(spark, page_ids, hits))
        )
        expected |= dict.fromkeys(map(str, page_ids), hits)
        assert rows(table.read(), "page", "hits") == sorted(expected.items())
    assert rows_written == [20_000, 1, 1_001, 1, 3, 20_500]
    assert len(versions.list_current_parts(table.folder)) == 1


def test_retention_expires_only_versions_from_current_run(warehouse, batch):
    def upsert_and_list_versions(grace_period):
        table = replace(warehouse, retention=versions.Retention(grace_period))[SPEC]
        for hits in range(3):
            table.upsert(batch("hits", (APRIL, "a", hits)), SECOND)
        assert rows(table.read(), "hits") == [(2,), (9,)]
        return sorted(
            int(name.removeprefix("version="))
            for (name,) in table.folder.find("version=*")
        )

    warehouse[SPEC].upsert(batch("hits", (MARCH, "a", 9), (APRIL, "a", 9)), FIRST)
    assert upsert_and_list_versions(timedelta(hours=1)) == [1, 2, 3, 4]
    assert upsert_and_list_versions(timedelta(0)) == [1, 2, 3, 4, 7]


def test_change_log_is_idempotent_across_interruption_and_retries(
    warehouse, batch, monkeypatch
):
    def interrupt_before_table_write(folder, *args, write=versions.write_version):
        if folder.path.endswith(SPEC.name):
            raise KeyboardInterrupt
        return write(folder, *args)

    table = warehouse[SPEC]
    change_log = warehouse[change_log_spec(SPEC)]
    table.upsert(batch("note", (APRIL, "same", None), (APRIL, "other", None)), FIRST)
    updates_df = batch(
        "note", (APRIL, "same", None), (APRIL, "other", ""), (MARCH, "new", None)
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(versions, "write_version", interrupt_before_table_write)
        table.upsert(updates_df, SECOND, log_under=APRIL)
    for _ in range(2):
        table.upsert(updates_df, SECOND, log_under=APRIL)

    json_template = '{"date":"2025-04-01","page":"other","note":%s,"hits":0}'
    assert rows(change_log.read(), "row_key", "old_values", "new_values") == [
        (
            '{"date":"2025-03-31","page":"new"}',
            None,
            '{"date":"2025-03-31","page":"new","note":null,"hits":0}',
        ),
        (
            '{"date":"2025-04-01","page":"other"}',
            json_template % "null",
            json_template % '""',
        ),
    ]
    assert rows(count_net_changes(change_log.read())) == [("visits", 1, 1)]
    table.upsert(
        batch("note", (APRIL, "other", None), (MARCH, "new", "x")),
        SECOND,
        log_under=APRIL,
    )
    assert (change_log.read().count(), rows(count_net_changes(change_log.read()))) == (
        4,
        [("visits", 1, 0)],
    )


def test_existing_table_keeps_its_partition_granularity(warehouse, batch):
    replace(warehouse, period="day")[SPEC].upsert(batch("hits", (APRIL, "a", 1)), FIRST)
    assert warehouse[SPEC].upsert(batch("hits", (APRIL, "a", 2)), SECOND).periods == {
        "2025-04-01"
    }
    assert rows(warehouse[SPEC].read(DateRange(APRIL, APRIL)), "hits") == [(2,)]


def test_interrupted_upsert_causes_no_data_loss(warehouse, batch, monkeypatch):
    def write_files_then_interrupt(folder, writer, *args):
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        writer.parquet(f"{folder.path}/version=2")
        raise KeyboardInterrupt

    table = warehouse[SPEC]
    updates_df = batch("hits", (MARCH, "a", 7), (APRIL, "b", 8))
    table.upsert(batch("hits", (MARCH, "a", 1), (APRIL, "a", 2)), FIRST)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(versions, "write_version", write_files_then_interrupt)
        table.upsert(updates_df, SECOND)
    assert rows(table.read(), "hits") == [(1,), (2,)]

    table.upsert(updates_df, SECOND)
    assert rows(table.read(), "hits") == [(2,), (7,), (8,)]


def test_replace_deletes_missing_keys_and_preserves_created_at(warehouse, batch):
    table = warehouse[replace(SPEC, dated_by=None)]
    table.replace(batch("hits", (MARCH, "a", 1), (APRIL, "a", 2)), FIRST)
    table.replace(batch("hits", (APRIL, "a", 3)), SECOND)
    assert rows(table.read(), "hits", "created_at") == [(3, naive_timestamp("05-01"))]
    table.replace(batch("hits"), SECOND)
    assert rows(table.read()) == []


def test_added_columns_use_defaults_for_existing_rows(warehouse, batch):
    warehouse[SPEC].upsert(
        batch("hits", (MARCH, "a", 1), (APRIL, "a", 2), (APRIL, "b", 3)), FIRST
    )
    new_fields = (*metrics("decimal(10,2)", "cost"), *optional("string", "owner"))
    evolved_spec = SPEC.add_columns(*new_fields)
    warehouse[evolved_spec].upsert(
        batch("cost", (APRIL, "b", "1.5"), cost="string"), SECOND
    )

    stored_rows = rows(warehouse[evolved_spec].read(), "hits", "cost", "owner")
    assert stored_rows == [(1, 0, None), (2, 0, None), (3, Decimal("1.50"), None)]
    assert evolved_spec.add_columns(*new_fields) == evolved_spec
    with pytest.raises(ValueError, match="needs a default"):
        SPEC.add_columns(*required("string", "owner"))


def test_fetch_applies_filter_order_and_limit(warehouse, batch):
    warehouse[SPEC].upsert(
        batch("hits", *((APRIL, str(n), n) for n in range(5))), FIRST
    )
    result_df = warehouse[SPEC].fetch("hits > 0", order=["hits"], limit=2)
    assert [row.hits for row in result_df.collect()] == [1, 2]


def test_reject_reason_reports_first_validation_failure(spark):
    fields = (
        *required("date", "date"),
        *metrics("bigint", "n"),
        *metrics("decimal(4,2)", "cost"),
    )
    raw_rows = [
        ("a", "2025-04-01", " ", "99.994"),
        ("b", "2025-04-01", "1e19", "99.995"),
        ("c", "2025-04-01", "1e19", "n/a"),
        ("d", "", "n/a", None),
        ("e", None, "2.9", None),
    ]
    raw_df = create_literal_df(
        spark, dict.fromkeys(["id", "date", "n", "cost"], "string"), raw_rows
    )
    assert rows(
        conform_to_schema(raw_df, fields), "id", "n", "cost", "reject_reason"
    ) == [
        ("a", 0, Decimal("99.99"), None),
        ("b", 0, 0, "overflow"),
        ("c", 0, 0, "bad_number"),
        ("d", 0, 0, "bad_date"),
        ("e", 2, 0, "missing_value"),
    ]

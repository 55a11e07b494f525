"""An upsert writes only changed rows, regardless of how much of the table the batch restates."""

from dataclasses import replace

import pytest

from tallyhouse import Landing
from tallyhouse.operators.rows import create_literal_df
from tallyhouse.plans import nightly
from tallyhouse.queries.sample import LATEST_NIGHTLY_RUN
from tallyhouse.warehouse import table as tables
from tallyhouse.warehouse.spec import (
    Precedence,
    ConflictPolicy,
    TableSpec,
    metrics,
    optional,
    required,
)
from tests.support import rows, count_read_and_shuffled_rows
from tests.test_warehouse import (
    APRIL,
    FIRST,
    MARCH,
    SECOND,
    SPEC,
    make_pages_batch,
    count_rows_written,
)


@pytest.fixture
def always_sifted(monkeypatch):
    monkeypatch.setattr(tables, "SIFTED_BYTES", 0)


@pytest.mark.parametrize("warehouse", [{"bucket_bytes": 600_000}], indirect=True)
@pytest.mark.parametrize("dated_by", ["date", None])
def test_restated_window_writes_only_changed_rows(spark, warehouse, dated_by):
    table = warehouse[replace(SPEC, dated_by=dated_by)]
    march_df = make_pages_batch(spark, range(6_000), 0, MARCH)
    table.upsert(march_df.union(make_pages_batch(spark, range(6_000), 0)), FIRST)
    base_parts = table.parts()

    restated_df = march_df.union(make_pages_batch(spark, range(5_990), 0)).union(
        make_pages_batch(spark, range(5_990, 6_020), 1)
    )
    assert [count_rows_written(table, restated_df) for _ in range(2)] == [30, 0]
    assert table.parts()[:-1] == base_parts
    assert rows(table.read(), "count(*)", "sum(hits)") == [(12_020, 30)]


def test_change_detection_shuffles_each_row_at_most_once(spark, warehouse):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = replace(warehouse, spark=session, bucket_bytes=600_000)[SPEC]
    batch_df = make_pages_batch(session, range(12_000), 0)
    table.upsert(batch_df, FIRST)
    # Expect four shuffles: the batch keys for validation and for the lookup, the batch, and the matching stored rows.
    assert (
        count_read_and_shuffled_rows(session, lambda: table.upsert(batch_df, SECOND))[1]
        < 4.1 * 12_000
    )


def test_null_case_and_whitespace_differences_count_as_changes(
    spark, warehouse, always_sifted
):
    def make_notes_df(*values):
        records = [(APRIL, str(page), note) for page, note in enumerate(values)]
        return create_literal_df(
            spark, {"date": "date", "page": "string", "note": "string"}, records
        )

    table = warehouse[SPEC]
    updated_notes = (None, "a", "", None, "A", "a ")
    table.upsert(make_notes_df(None, "a", None, "a", "a", "a"), FIRST)
    table.upsert(make_notes_df(*updated_notes), SECOND)
    assert (
        tuple(note for _, note in rows(table.read(), "page", "note")) == updated_notes
    )
    assert (
        count_rows_written(table, make_notes_df(*updated_notes))
        == count_rows_written(table, make_notes_df(*updated_notes).drop("note"))
        == 0
    )


def test_change_not_yet_visible_to_readers_is_still_written(
    spark, warehouse, always_sifted
):
    fields = (*required("string", "id", "shop"), *metrics("int", "bid"))
    merge_options = {
        "precedence": (Precedence(optional("int", "fetch")),),
        "rivalry": ConflictPolicy("shop", won_by=("bid", "shop")),
    }
    table = warehouse[TableSpec("offers", ("id",), fields, **merge_options)]

    def upsert_and_count(*records):
        schema = {"id": "int", "shop": "string", "fetch": "int", "bid": "int"}
        return count_rows_written(table, create_literal_df(spark, schema, records))

    upsert_and_count((1, "a", 1, 5), (1, "b", 1, 9))
    assert (
        upsert_and_count((1, "a", 3, 5)),
        upsert_and_count((1, "a", 2, 7)),
        upsert_and_count((1, "b", 2, 1)),
    ) == (1, 0, 1)
    assert rows(table.read(), "shop", "bid") == [("a", 5)]


def test_nightly_rerun_creates_no_new_table_versions(
    spark, warehouse, data_root, always_sifted
):
    def refresh_and_list_versions(run):
        nightly.refresh_or_raise(
            Landing(spark, str(data_root / "sf0.001")), warehouse, run
        )
        return sorted(warehouse.folder.find("*/version=*"))

    initial_versions = refresh_and_list_versions(LATEST_NIGHTLY_RUN)
    assert (
        len(initial_versions) >= len(nightly.LOADS)
        and refresh_and_list_versions(replace(LATEST_NIGHTLY_RUN, started_at=SECOND))
        == initial_versions
    )

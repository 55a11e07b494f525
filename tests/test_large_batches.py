"""Cost of large batches: no data is collected to the driver, and shuffles are kept to a minimum."""

from dataclasses import replace

import pytest

from tallyhouse.session import staged
from tallyhouse.warehouse import layers
from tallyhouse.warehouse.changes import change_log_spec, count_net_changes
from tests.support import (
    get_physical_plan,
    rows,
    count_read_and_shuffled_rows,
    collect_stage_metrics,
)
from tests.test_warehouse import APRIL, FIRST, MARCH, SECOND, SPEC, make_pages_batch


def test_large_upsert_with_change_log_does_not_broadcast_keys_or_rows(spark, warehouse):
    table = warehouse[SPEC]
    batch = make_pages_batch(spark, range(40_000, 160_000), 1)
    table.upsert(make_pages_batch(spark, range(120_000), 0), FIRST)
    stages = collect_stage_metrics(
        spark, lambda: table.upsert(batch, SECOND, log_under=APRIL)
    )
    assert sum(stage.resultSize() for stage in stages) < 1 << 20
    assert rows(
        count_net_changes(warehouse[change_log_spec(SPEC)].read()),
        "inserted",
        "changed",
    ) == [(40_000, 80_000)]
    assert rows(table.read(), "count(*)", "sum(hits)") == [(160_000, 120_000)]


def test_large_upper_layer_keys_are_not_broadcast(spark, warehouse, monkeypatch):
    monkeypatch.setattr(layers, "SHARED_JOIN_BYTES", 1_000)
    table = warehouse[SPEC]
    table.upsert(make_pages_batch(spark, range(20_000), 0), FIRST)
    table.upsert(make_pages_batch(spark, range(1_000), 1), SECOND)
    assert len(table.parts()) == 2 and "Broadcast" not in get_physical_plan(
        table.read()
    )
    assert rows(table.read(), "count(*)", "sum(hits)") == [(20_000, 1_000)]


@pytest.mark.parametrize("warehouse", [{"bucket_bytes": 300_000}], indirect=True)
def test_large_batch_joins_stored_rows_in_one_shuffle_across_periods(spark, warehouse):
    table = warehouse[replace(SPEC, insert_only=True)]
    actual = []
    table.append(
        make_pages_batch(spark, range(4_000), 1, MARCH).union(
            make_pages_batch(spark, range(12_000), 2)
        ),
        FIRST,
    )
    assert (
        len(table.read().inputFiles())
        == sum(part.buckets for part in table.parts())
        > 2
    )
    batch = make_pages_batch(spark, range(3_000, 9_000), 0, MARCH).union(
        make_pages_batch(spark, range(10_000, 20_000), 0)
    )
    with staged(
        spark,
        batch.unionByName(
            make_pages_batch(spark, range(1), 0).drop("page"), allowMissingColumns=True
        ),
    ) as staged_df:
        counts_df = (
            table.with_stored(staged_df, earlier="hits").groupBy("earlier").count()
        )
        _, shuffled_rows = count_read_and_shuffled_rows(
            spark, lambda: actual.extend(rows(counts_df))
        )
    assert (
        actual == [(None, 13_001), (1, 1_000), (2, 2_000)]
        and shuffled_rows < 16_000 + 16_001 + 100
    )


def test_restated_window_is_merged_and_compared_in_one_join(spark, warehouse):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = replace(warehouse, spark=session)[SPEC]
    batch = make_pages_batch(session, range(12_000), 0)
    table.upsert(batch, FIRST)
    parts_before = table.parts()
    # Three shuffles are expected: the batch keys for validation, then the batch and the stored rows for the join.
    assert (
        count_read_and_shuffled_rows(session, lambda: table.upsert(batch, SECOND))[1]
        < 3.1 * 12_000
    )
    assert table.parts() == parts_before

"""Live daily store metrics.

A new segment can change an instance's data date, invalidate a column or introduce a preferred report, so the
table is fully recomputed after each micro-batch. This is cheap: each segment is parsed only once into a few
partial aggregates per instance, and the table is derived from those aggregates alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators import store
from tallyhouse.operators.rows import filter_without_pushdown
from tallyhouse.session import run_in_parallel, staged
from tallyhouse.streaming.stream import MicroBatch, StreamingJob
from tallyhouse.warehouse.catalog import STORE_DAILY, quarantine_of
from tallyhouse.warehouse.spec import Field, TableSpec, required


def _batch_totals_spec(
    name: str, key_fields: tuple[Field, ...], *value_fields: Field
) -> TableSpec:
    """Build the spec for a table of per-batch totals. The key includes ``batch_id``, so retries are idempotent."""
    key_fields = (
        *required("bigint", "batch_id"),
        *required("string", "report_name"),
        *required("date", "processing_date"),
        *required("int", "instance_no"),
        *key_fields,
    )
    return TableSpec(
        name,
        tuple(field.name for field in key_fields),
        (*key_fields, *value_fields),
        dated_by="processing_date",
    )


INSTANCE_BATCH_TOTALS = _batch_totals_spec(
    "live_store_instances",
    (),
    *required("int", "report_position"),
    *required("bigint", "segments"),
)
DOWNLOAD_BATCH_TOTALS = _batch_totals_spec(
    "live_store_downloads",
    required("date", "date"),
    *required(store.SUM_TYPE, "downloads"),
    *required("boolean", "has_units"),
)
ENGAGEMENT_BATCH_TOTALS = _batch_totals_spec(
    "live_store_engagement",
    (*required("bigint", "layout"), *required("int", "alias_no")),
    *required(store.SUM_TYPE, "total"),
    *required("boolean", "has_junk"),
)
LIVE_STORE_DAILY = TableSpec("live_store_daily", STORE_DAILY.key, STORE_DAILY.fields)


def _write_batch(batch: MicroBatch) -> None:
    def upsert_and_read(spec: TableSpec, totals_df: DataFrame) -> DataFrame:
        batch.upsert(spec, totals_df.selectExpr("*", f"{batch.id}L AS batch_id"))
        return batch.warehouse[spec].read()

    dated_downloads_df = filter_without_pushdown(
        store.aggregate_downloads(batch.rows, batch.run.app_id), "date IS NOT NULL"
    )
    instances_df, downloads_df, engagement_df = run_in_parallel(
        batch.warehouse.spark,
        [
            lambda: upsert_and_read(
                INSTANCE_BATCH_TOTALS, store.aggregate_instances(batch.rows)
            ),
            lambda: upsert_and_read(DOWNLOAD_BATCH_TOTALS, dated_downloads_df),
            lambda: upsert_and_read(
                ENGAGEMENT_BATCH_TOTALS,
                store.aggregate_engagement(batch.rows, batch.run.app_id),
            ),
        ],
    )
    selection_df = store.select_report(instances_df)
    downloads_df = store.filter_selected_instances(
        downloads_df, selection_df, store.DOWNLOADS
    )
    engagement_df = store.filter_selected_instances(
        engagement_df, selection_df, store.ENGAGEMENT
    )
    with staged(
        batch.warehouse.spark,
        store.build_instance_records(selection_df, downloads_df, engagement_df),
    ) as records_df:
        daily_df = (
            store.daily_figures(records_df).select(*LIVE_STORE_DAILY.columns).fillna(0)
        )
        writes = [
            lambda: batch.warehouse[LIVE_STORE_DAILY].replace(
                daily_df, batch.started_at
            ),
            lambda: batch.upsert(
                quarantine_of(LIVE_STORE_DAILY), store.overflowing_sums(records_df)
            ),
        ]
        run_in_parallel(batch.warehouse.spark, writes)


store_daily = StreamingJob("store_segments", LIVE_STORE_DAILY, _write_batch)

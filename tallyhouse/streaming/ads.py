"""Live daily totals per paid channel.

Restating a total requires the values that a fetch replaces, so a separate table stores the latest daily metrics
for each keyword and campaign, along with the fetch they came from. Each micro-batch reads and re-aggregates
only the date partitions it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.numbers import cast_money
from tallyhouse.functions.sql import aliased_columns
from tallyhouse.operators import ads, paid
from tallyhouse.session import run_in_parallel, staged
from tallyhouse.streaming.stream import MicroBatch, StreamingJob
from tallyhouse.warehouse.catalog import quarantine_of
from tallyhouse.warehouse.spec import TableSpec, metrics, optional, required
from tallyhouse.warehouse.validation import refused

LIVE_AD_ITEMS = TableSpec(
    "live_ad_items",
    key=ads.RESTATEMENT_KEY,
    dated_by="date",
    period="day",
    fields=(
        *required("date", "date"),
        *required("string", "channel", "scope", "item"),
        *required("timestamp", "fetched_at"),
        *required("bigint", "response_id"),
        *metrics("bigint", "impressions", "clicks", "installs"),
        *metrics("decimal(18,2)", "spend"),
    ),
)

LIVE_DAILY_METRICS = TableSpec(
    "live_daily_metrics",
    key=("date", "channel"),
    fields=(
        *required("date", "date"),
        *required("string", "channel"),
        *optional("bigint", "impressions", "clicks"),
        *metrics("decimal(18,2)", "spend"),
        *optional("bigint", "installs"),
    ),
)


def _write_batch(batch: MicroBatch) -> None:
    listed_df = ads.filter_by_listed_parents(
        batch.rows, batch.landing.read("ad_parents")
    )
    with staged(batch.warehouse.spark, ads.parse_ad_records(listed_df)) as records_df:
        latest_df = ads.get_latest_records(records_df)
        rejected_df = refused(records_df, "response_id").union(
            ads.find_count_overflows(latest_df, ads.RESTATEMENT_KEY)
        )
        writes = [
            lambda: _upsert_daily_metrics(latest_df, batch),
            lambda: batch.upsert(quarantine_of(LIVE_DAILY_METRICS), rejected_df),
        ]
        run_in_parallel(batch.warehouse.spark, writes)


def _upsert_daily_metrics(latest_df: DataFrame, batch: MicroBatch) -> None:
    by_fetch = latest_df.groupBy(*ads.RESTATEMENT_KEY, *ads.FETCH_ORDER)
    items_df = by_fetch.agg(
        *aliased_columns(**ads.COUNT_SUMS, spend=cast_money("sum(spend)"))
    ).filter(ads.SUMS_FIT_BIGINT)
    write_result = batch.upsert(LIVE_AD_ITEMS, items_df, newer_by=ads.FETCH_ORDER)
    affected_df = batch.warehouse[LIVE_AD_ITEMS].read_periods(write_result.periods)
    batch.upsert(LIVE_DAILY_METRICS, paid.daily_metrics(affected_df))


daily_metrics = StreamingJob("ad_pages", LIVE_DAILY_METRICS, _write_batch)

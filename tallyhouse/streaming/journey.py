"""Live journey stage per user. The target table is the only state: newer records replace older ones."""

from __future__ import annotations

from tallyhouse.operators.journey import get_invalid_records, get_latest_records
from tallyhouse.session import run_in_parallel
from tallyhouse.streaming.stream import MicroBatch, StreamingJob
from tallyhouse.warehouse.catalog import quarantine_of
from tallyhouse.warehouse.spec import TableSpec, metrics, required

LIVE_USER_JOURNEY = TableSpec(
    "live_user_journey",
    key=("user_id",),
    fields=(
        *required("string", "user_id"),
        *required("bigint", "record_id"),
        *required("string", "journey_stage", "current_status"),
        *metrics("bigint", "days_active", "total_logs"),
        *required("timestamp", "updated_at"),
    ),
)


def _write_batch(batch: MicroBatch) -> None:
    def upsert_users() -> None:
        latest_df = get_latest_records(batch.rows).withColumnRenamed(
            "fetched_at", "updated_at"
        )
        users_df = latest_df.select(*LIVE_USER_JOURNEY.columns)
        batch.upsert(LIVE_USER_JOURNEY, users_df, newer_by=("updated_at", "record_id"))

    def quarantine_invalid_records() -> None:
        batch.upsert(quarantine_of(LIVE_USER_JOURNEY), get_invalid_records(batch.rows))

    run_in_parallel(batch.warehouse.spark, [upsert_users, quarantine_invalid_records])


user_journey = StreamingJob("journey_records", LIVE_USER_JOURNEY, _write_batch)

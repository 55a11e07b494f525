"""Backfill historical event counts in chunks of a few weeks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from tallyhouse.operators.events import daily_event_counts
from tallyhouse.plans.loads import visible_events
from tallyhouse.plans.progress import Progress
from tallyhouse.settings import ONE_DAY, DateRange, Run
from tallyhouse.sources.event_shards import FINAL, INTRADAY, shards
from tallyhouse.sources.landing import Landing
from tallyhouse.warehouse.catalog import EVENT_COUNTS
from tallyhouse.warehouse.table import Warehouse, WriteResult


def store_provisional_counts(
    landing: Landing, warehouse: Warehouse, run: Run
) -> WriteResult:
    """Upsert provisional event counts from all intraday shards. Counts from final shards replace them later."""
    counts = daily_event_counts(shards(visible_events(landing, run), INTRADAY))
    return warehouse[EVENT_COUNTS].upsert(counts, run.started_at)


def backfill_event_counts(
    landing: Landing,
    warehouse: Warehouse,
    run: Run,
    *,
    chunk_days: int = 30,
    max_chunks: int | None = None,
    resume: bool = False,
) -> int:
    """Recompute event counts from final shards in the lookback window, upserting one date chunk at a time.

    Chunks are split by event date, not by shard: a date's events can span several shards, and distinct user
    counts are not additive. Parquet statistics let each chunk skip shards that contain none of its dates.

    Args:
        max_chunks: Stop after this many chunks, to spread a long backfill over several runs.
        resume: Skip chunks completed by the previous attempt with the same settings.

    Returns:
        The number of chunks remaining.
    """
    final_events = shards(visible_events(landing, run), FINAL, run.recent_days)
    progress = Progress(warehouse, "backfill", run, resume)
    chunks = {
        f"{chunk.start}..{chunk.end}": chunk
        for chunk in _build_date_chunks(run, chunk_days)
    }
    pending_steps = [step for step in chunks if not progress.is_done(step)]
    steps_to_run = pending_steps[:max_chunks]
    for step in steps_to_run:
        warehouse[EVENT_COUNTS].upsert(
            daily_event_counts(_filter_by_date_range(final_events, chunks[step])),
            run.started_at,
        )
        progress.mark_done(step)
    return len(pending_steps) - len(steps_to_run)


def _build_date_chunks(run: Run, chunk_days: int) -> list[DateRange]:
    """Build ranges covering all dates. The first and last are open-ended, as event and shard dates can differ."""
    if chunk_days < 1:
        raise ValueError(f"chunk_days must be at least 1, not {chunk_days}")
    offsets = range(chunk_days, run.lookback_days or 0, chunk_days)
    boundaries = [run.recent_days.start + timedelta(days=offset) for offset in offsets]
    return [
        DateRange(start, end and end - ONE_DAY)
        for start, end in zip([None, *boundaries], [*boundaries, None])
    ]


def _filter_by_date_range(events: DataFrame, date_range: DateRange) -> DataFrame:
    if date_range.start:
        events = events.filter(f"event_date >= '{date_range.start:%Y%m%d}'")
    if date_range.end:
        events = events.filter(f"event_date <= '{date_range.end:%Y%m%d}'")
    return events

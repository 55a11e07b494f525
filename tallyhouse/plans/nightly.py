"""Nightly entry point: run all loads in parallel, isolating failures so that one cannot stop the others."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from tallyhouse.plans.loads import LOADS, Load
from tallyhouse.plans.progress import Progress
from tallyhouse.session import run_in_parallel
from tallyhouse.settings import Run
from tallyhouse.sources.landing import Landing
from tallyhouse.warehouse.table import Warehouse

LOADED = "loaded"
ALREADY_LOADED = "done_earlier"
NO_INPUT = "no_input"
FAILED = "failed"

SELECTABLE_NAMES = sorted({name for load in LOADS for name in (load.source, load.name)})

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The result of one load. ``stored_rows`` is the target table's row count, or ``None`` if the load failed."""

    job: str
    status: str
    stored_rows: int | None = None
    error: str | None = None


def select_loads(only: Collection[str] = ()) -> list[Load]:
    """Return the loads whose name or source is in ``only``, or all loads if it is empty."""
    if unknown := set(only) - set(SELECTABLE_NAMES):
        raise ValueError(
            f"unknown sources or loads {sorted(unknown)}; choose from {SELECTABLE_NAMES}"
        )
    return [
        load for load in LOADS if not only or load.name in only or load.source in only
    ]


def refresh(
    landing: Landing,
    warehouse: Warehouse,
    run: Run,
    only: Collection[str] = (),
    resume: bool = False,
) -> list[LoadResult]:
    """Run the loads and return their results. Loads with missing input are skipped; failures are reported, not raised.

    Args:
        only: Sources or individual loads to run. Defaults to all loads.
        resume: Skip the loads completed by the last attempt with the same settings.
    """
    loads = select_loads(only)
    progress = Progress(warehouse, "refresh", run, resume)

    def run_load(load: Load) -> LoadResult:
        try:
            if progress.is_done(load.name):
                status = ALREADY_LOADED
            elif not all(map(landing.has, load.inputs)):
                status = NO_INPUT
            else:
                load(landing, warehouse, run)
                progress.mark_done(load.name)
                status = LOADED
            return LoadResult(load.name, status, warehouse[load.spec].read().count())
        except Exception as error:
            log.exception("%s failed", load.name)
            return LoadResult(load.name, FAILED, error=str(error).partition("\n")[0])

    return run_in_parallel(warehouse.spark, [partial(run_load, load) for load in loads])


def refresh_or_raise(
    landing: Landing, warehouse: Warehouse, run: Run, only: Collection[str] = ()
) -> None:
    """Run :func:`refresh` and, once all loads have been attempted, raise ``RuntimeError`` if any failed."""
    if failures := [
        result
        for result in refresh(landing, warehouse, run, only)
        if result.status == FAILED
    ]:
        raise RuntimeError(
            "; ".join(f"{failure.job} failed: {failure.error}" for failure in failures)
        )

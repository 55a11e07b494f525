"""Checkpoint the completed steps of a long-running job so that it can resume after an interruption."""

from __future__ import annotations

import hashlib
from dataclasses import asdict

from tallyhouse.settings import Run
from tallyhouse.warehouse.table import Warehouse


class Progress:
    """Tracks the completed steps of one job attempt as empty marker folders alongside the tables.

    With ``resume``, the last attempt with the same settings is continued; otherwise a new one begins.
    Steps are idempotent, so an interruption before a step's marker is written only causes that step to rerun.
    """

    def __init__(self, warehouse: Warehouse, job: str, run: Run, resume: bool):
        settings = {
            name: value for name, value in asdict(run).items() if name != "started_at"
        }
        fingerprint = hashlib.sha256(repr(settings).encode()).hexdigest()[:16]
        attempts_folder = (
            warehouse.folder / f"_progress/{job}-{run.target_date}-{fingerprint}"
        )
        last_attempt = max(
            (int(number) for (number,) in attempts_folder.find("*")), default=0
        )
        self._folder = attempts_folder / str(
            last_attempt if resume else last_attempt + 1
        )
        self._folder.create()
        self._done = {step for (step,) in self._folder.find("*")}

    def is_done(self, step: str) -> bool:
        return step in self._done

    def mark_done(self, step: str) -> None:
        (self._folder / step).create()
        self._done.add(step)

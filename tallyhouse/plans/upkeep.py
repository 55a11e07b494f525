"""Warehouse maintenance: compact layers and delete the folders superseded by compaction or by loads.

Stored values never change and every step leaves the tables consistent, so maintenance can be interrupted and
restarted at any point. It counts as a table writer: run it between loads, never concurrently with them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from tallyhouse.session import run_in_parallel
from tallyhouse.warehouse.layers import read_parts
from tallyhouse.warehouse.spec import TableSpec
from tallyhouse.warehouse.table import Table, Warehouse
from tallyhouse.warehouse.versions import superseded_folders

# Layers are compacted once their files hold more than this many physical rows per live row.
MAX_ROW_AMPLIFICATION = 2


@dataclass(frozen=True)
class MaintenanceResult:
    """Table statistics after maintenance. ``left_behind`` lists the superseded folders not eligible for deletion."""

    table: str
    stored_rows: int
    rows_on_disk: int
    folded_periods: int
    left_behind: tuple[str, ...]


def maintain_tables(
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    thorough: bool = False,
    grace: timedelta = timedelta(0),
) -> list[MaintenanceResult]:
    """Compact the tables with too many superseded rows, or all tables if ``thorough``, and reclaim storage.

    Only superseded folders that this run wrote through a warehouse with a ``retention`` are deleted. Folders from
    other runs are never deleted, since this job cannot verify who owns them or that they have no active readers.
    They are reported instead, for a retention job that has that information.

    Args:
        grace: Minimum time between a folder being superseded and its deletion, to protect in-flight reads.
    """

    def maintain_table(table: Table) -> MaintenanceResult:
        live_rows = table.read().count()
        layers_df = read_parts(warehouse.spark, table.spec, table.parts())
        needs_compaction = (
            thorough or layers_df.count() > MAX_ROW_AMPLIFICATION * live_rows
        )
        compacted = table.compact() if needs_compaction else ()
        if warehouse.retention:
            warehouse.retention.release(table.folder, grace)
        retained_folders = tuple(sorted(superseded_folders(table.folder)))
        return MaintenanceResult(
            table.spec.name,
            live_rows,
            table.rows_on_disk(),
            len(compacted),
            retained_folders,
        )

    return run_in_parallel(
        warehouse.spark, [partial(maintain_table, warehouse[spec]) for spec in specs]
    )

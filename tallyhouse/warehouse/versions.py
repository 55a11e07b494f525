"""Versioned table layout with atomic commits: an interrupted write leaves the table unchanged.

A write never modifies an existing file. It adds ``<table>/version=<n>``, with a ``period=<p>`` folder for each
changed partition if the table is date-partitioned. A version is committed once Spark writes its ``_SUCCESS`` marker.

A version contains complete partitions unless it is named ``version=<n>-<layer>``. In that case it is a delta layer
of recently changed rows, which shadow rows with the same key in lower layers. Within its partitions, a version
supersedes older folders at its own layer and above. Large versions use Spark's hash bucketing and are named
``version=<n>-<layer>-<buckets>``. Each table supports only one writer at a time.
"""

from __future__ import annotations

import time
from collections import defaultdict
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrameWriter

from tallyhouse.files import Folder
from tallyhouse.session import catalog_entry

PERIOD = "period"
WHOLE_TABLE = ""
_FINISHED = "_SUCCESS"


class PartitionVersion(NamedTuple):
    """The folder that stores one version of one partition, also called a part."""

    number: int
    layer: int
    buckets: int
    period: str
    path: str


def write_version(
    table: Folder, writer: DataFrameWriter, layer: int = 0, buckets: int = 1
) -> int:
    """Write the next version and return its number. Uncommitted numbers are skipped, so nothing is overwritten."""
    number = 1 + max(
        (_parse_version_folder(name)[0] for (name,) in table.find("version=*")),
        default=0,
    )
    path = (table / _format_version_folder(number, layer, buckets)).path
    writer.format("parquet").mode("errorifexists").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    if buckets == 1:
        writer.save(path)
    else:
        with catalog_entry(table.spark) as name:
            writer.option("path", path).saveAsTable(name)
    return number


def list_current_parts(table: Folder) -> list[PartitionVersion]:
    """List the parts visible to readers, grouped by partition and ordered from the lowest layer up."""
    return _drop_superseded(_list_committed_parts(table))


def list_current_layers(table: Folder) -> list[PartitionVersion]:
    """Like :func:`list_current_parts`, for unpartitioned tables. Skips superseded versions by folder name alone."""
    parts = []
    for number, layer, buckets in sorted(
        (_parse_version_folder(name) for (name,) in table.find("version=*")),
        reverse=True,
    ):
        version_folder = table / _format_version_folder(number, layer, buckets)
        if (not parts or layer < parts[0].layer) and (
            version_folder / _FINISHED
        ).exists():
            parts.insert(
                0,
                PartitionVersion(
                    number, layer, buckets, WHOLE_TABLE, version_folder.path
                ),
            )
    return parts


def superseded_folders(table: Folder) -> dict[str, int]:
    """Map each folder that is no longer visible to new reads to its version number.

    This includes whole versions, individual partitions, and output from interrupted writes before a later commit.
    """
    committed_parts = _list_committed_parts(table)
    current_parts = set(_drop_superseded(committed_parts))
    active_versions = {part.number for part in current_parts}
    latest = max((part.number for part in current_parts), default=0)
    versions = {
        (table / name).path: _parse_version_folder(name)[0]
        for (name,) in table.find("version=*")
    }
    superseded_parts = {
        part.path: part.number
        for part in committed_parts
        if part.number in active_versions and part not in current_parts
    }
    return superseded_parts | {
        path: number
        for path, number in versions.items()
        if number < latest and number not in active_versions
    }


class Retention:
    """Deletes versions written by this run once they have been superseded for longer than ``grace``.

    This bounds the stale data left by a stream or a series of loads. ``grace`` must exceed the longest read,
    including this run's own reads. Versions written by other runs are never deleted.
    """

    def __init__(self, grace: timedelta):
        self.grace = grace
        self._written: dict[str, set[int]] = defaultdict(set)
        self._superseded_at: dict[str, float] = {}

    def after_write(self, table: Folder, version: int) -> None:
        self._written[table.path].add(version)
        self.release(table, self.grace)

    def release(self, table: Folder, grace: timedelta) -> None:
        """Delete expired folders. The commit marker is removed before any data, so an interrupted delete is safe."""
        written_versions = self._written[table.path]
        now = time.monotonic()
        for path, version in superseded_folders(table).items():
            if (
                version in written_versions
                and now - self._superseded_at.setdefault(path, now)
                >= grace.total_seconds()
            ):
                folder = Folder(table.spark, path)
                (folder / _FINISHED).remove()
                folder.remove()
                del self._superseded_at[path]


def _list_committed_parts(table: Folder) -> list[PartitionVersion]:
    """List the parts of all committed versions, oldest first."""
    committed_versions = [name for name, _ in table.find(f"version=*/{_FINISHED}")]
    partition_paths = defaultdict(dict)
    for version, name in (
        table.find(f"version=*/{PERIOD}=*") if committed_versions else ()
    ):
        partition_paths[version][
            name.removeprefix(f"{PERIOD}=")
        ] = f"{table.path}/{version}/{name}"
    return sorted(
        PartitionVersion(*_parse_version_folder(version), period, path)
        for version in committed_versions
        for period, path in (
            partition_paths[version] or {WHOLE_TABLE: f"{table.path}/{version}"}
        ).items()
    )


def _drop_superseded(parts: list[PartitionVersion]) -> list[PartitionVersion]:
    layers = defaultdict(list)
    for part in parts:
        layers[part.period] = [
            *(lower for lower in layers[part.period] if lower.layer < part.layer),
            part,
        ]
    return [part for partition_layers in layers.values() for part in partition_layers]


def _format_version_folder(number: int, layer: int, buckets: int) -> str:
    if buckets > 1:
        return f"version={number}-{layer}-{buckets}"
    return f"version={number}-{layer}" if layer else f"version={number}"


def _parse_version_folder(folder_name: str) -> tuple[int, int, int]:
    number, _, layout = folder_name.removeprefix("version=").partition("-")
    layer, _, buckets = layout.partition("-")
    return int(number), int(layer or 0), int(buckets or 1)

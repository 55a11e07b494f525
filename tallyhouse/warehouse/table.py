"""Keyed tables stored in plain Parquet folders, with reads, key lookups and validated batch upserts."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.files import Folder
from tallyhouse.functions.sql import literal, aliased_columns
from tallyhouse.session import apply_defaults, staged
from tallyhouse.settings import ALL_DAYS, DateRange
from tallyhouse.warehouse import layers, pruning, versions
from tallyhouse.warehouse.changes import change_log_spec, diff_rows
from tallyhouse.warehouse.layers import Reach
from tallyhouse.warehouse.merge import (
    MergeRules,
    build_insert_rows,
    get_untouched_rows,
    upserted_rows,
)
from tallyhouse.warehouse.spec import CREATED_AT, TableSpec, field_types
from tallyhouse.warehouse.validation import (
    DUPLICATE_KEY,
    REJECT_REASON,
    ROW_REJECT_REASONS,
    conform_to_schema,
)
from tallyhouse.warehouse.versions import (
    PERIOD,
    WHOLE_TABLE,
    PartitionVersion,
    Retention,
)

# A period is a date partition, identified by its date prefix: "2025-03" or "2025-03-09".
PERIOD_LENGTHS = {"month": len("yyyy-MM"), "day": len("yyyy-MM-dd")}
# A merge does not compact layers that are more than this many times the size of the data it is already writing.
LAYER_RATIO = 4
# Parts up to this size are not bucketed, so a join on the key shuffles at most this much data per part.
BUCKET_BYTES = 32 << 20
# Merges that would write at least this much filter out unchanged rows first. Below this, rewriting them is cheaper.
SIFTED_BYTES = 1 << 20
# The largest power of two that Spark accepts as a bucket count.
_MOST_BUCKETS = 1 << 16
# Below this size, shuffle overhead outweighs the parallelism gained; AQE would also coalesce to one task.
_ONE_TASK_BYTES = 1 << 20
_SMALL_WRITE_BYTES = 16 << 20
_SMALL_WRITE_TASKS = 8

log = logging.getLogger(__name__)


class BatchValidationError(ValueError):
    """Raised when a batch violates its table spec. No rows are written."""

    def __init__(self, table: str, error_counts: dict[str, int]):
        summary = ", ".join(
            f"{reason} ({count})" for reason, count in error_counts.items()
        )
        super().__init__(f"{table} refused a batch: {summary}")
        self.faults = error_counts


@dataclass(frozen=True)
class WriteResult:
    """A batch's row count and the partitions its rows belong to."""

    rows: int
    periods: frozenset[str]


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under one root folder.

    Attributes:
        period: Granularity for new date-partitioned tables: ``month``, or ``day`` if a single day fills whole
            files. Existing tables keep their granularity.
        retention: Deletes versions that this run writes and later supersedes. If unset, no stored file is deleted.
        bucket_bytes: Approximate maximum bucket size. A partition layer larger than this is hash-bucketed by key,
            which bounds the data read per layer to look up or merge a single key.
    """

    spark: SparkSession
    root: str
    period: str = "month"
    retention: Retention | None = None
    bucket_bytes: int = BUCKET_BYTES
    _pinned: Mapping[str, list[PartitionVersion]] | None = None

    def __post_init__(self) -> None:
        if self.period not in PERIOD_LENGTHS:
            raise ValueError(
                f"period must be one of {sorted(PERIOD_LENGTHS)}, not {self.period!r}"
            )
        if self.bucket_bytes < 1:
            raise ValueError(
                f"bucket_bytes must be at least 1, not {self.bucket_bytes}"
            )
        apply_defaults(self.spark)

    @property
    def folder(self) -> Folder:
        return Folder(self.spark, self.root)

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(
            self, spec, None if self._pinned is None else self._pinned[spec.name]
        )

    def snapshot(self, specs: Iterable[TableSpec]) -> Warehouse:
        """Return a consistent, read-only snapshot of the given tables, isolated from later merges."""
        tables = [self[spec] for spec in specs]
        previous_state = None
        while (
            state := {table.spec.name: table.parts() for table in tables}
        ) != previous_state:
            previous_state = state
        return replace(self, _pinned=state)

    def superseded_folders(self) -> list[str]:
        """List folders superseded by later writes. A retention job may delete them once in-flight reads finish."""
        tables = (self.folder / name for (name,) in self.folder.find("*"))
        return [
            path
            for table in tables
            for path in sorted(versions.superseded_folders(table))
        ]


@dataclass(frozen=True)
class _ValidatedBatch:
    """A staged, validated batch, with its size in bytes per partition and the table's current parts."""

    rows: DataFrame
    written: WriteResult
    reach: Reach
    sizes: Mapping[str, int]
    current: list[PartitionVersion]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        size: int,
        stats: Sequence[Row],
        reach: Reach,
        current_parts: list[PartitionVersion],
    ) -> _ValidatedBatch:
        """Build a batch, allocating ``size`` across its partitions in proportion to their row counts."""
        n_rows = sum(row.n_rows for row in stats)
        sizes = {row["_period"]: size * row.n_rows // n_rows for row in stats}
        return cls(
            rows, WriteResult(n_rows, frozenset(sizes)), reach, sizes, current_parts
        )

    @property
    def touched(self) -> list[PartitionVersion]:
        return [part for part in self.current if part.period in self.written.periods]


class Table:
    """A stored table, accessed with ``warehouse[spec]``."""

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        snapshot_parts: list[PartitionVersion] | None = None,
    ):
        self.folder = warehouse.folder / spec.name
        self.spec = spec
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._pinned = snapshot_parts

    def parts(self) -> list[PartitionVersion]:
        """List the partition versions that currently make up the table."""
        if self._pinned is not None:
            return self._pinned
        return (
            versions.list_current_parts(self.folder)
            if self.spec.dated_by
            else versions.list_current_layers(self.folder)
        )

    def read(self, days: DateRange = ALL_DAYS) -> DataFrame:
        """Read the current rows, isolated from later writes. Only partitions that overlap ``days`` are scanned."""
        return self._read(self._parts_in(days), days)

    def read_periods(self, periods: Collection[str]) -> DataFrame:
        """Read all rows in the given partitions, as reported by a :class:`WriteResult`."""
        return self._read([part for part in self.parts() if part.period in periods])

    def fetch(
        self,
        where: Column | str = "true",
        order: Sequence[Column | str] = (),
        limit: int | None = None,
        days: DateRange = ALL_DAYS,
    ) -> DataFrame:
        """Return rows matching ``where``, with an optional sort order and ``limit``. The key breaks ties.

        Partitions are pruned by ``days`` and by predicates in ``where`` that reference only the partition date.
        Files are sorted by key, so key predicates can skip Parquet pages. A query for the oldest or newest
        ``limit`` rows scans only the partitions at that end of the date range, however long the table's history.
        """

        def read_filtered(selected_parts: Sequence[PartitionVersion]) -> DataFrame:
            return self._read(selected_parts, days).filter(where)

        parts = pruning.parts_meeting(
            self._spark, self.spec, self._parts_in(days), where
        )
        if limit is not None:
            return pruning.leading_rows(
                self.spec, parts, read_filtered, [*order, *self.spec.key], limit
            )
        return (
            read_filtered(parts).orderBy(*order, *self.spec.key)
            if order
            else read_filtered(parts)
        )

    def daily_totals(
        self,
        agg_exprs: Mapping[str, str],
        limit: int,
        newest: bool = False,
        days: DateRange = ALL_DAYS,
    ) -> DataFrame:
        """Compute SQL aggregates for each of the ``limit`` oldest or newest dates in ``days`` that have rows.

        As in :meth:`fetch`, only the partitions at that end of the date range are scanned.
        """
        if not (day := self.spec.dated_by):
            raise ValueError(f"{self.spec.name} is not split by date")

        def aggregate_by_day(selected_parts: Sequence[PartitionVersion]) -> DataFrame:
            return (
                self._read(selected_parts, days)
                .groupBy(day)
                .agg(*aliased_columns(**agg_exprs))
            )

        return pruning.leading_rows(
            self.spec,
            self._parts_in(days),
            aggregate_by_day,
            [F.desc(day) if newest else day],
            limit,
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows matching ``keys``, without duplicates.

        The scan is pruned to the matching partitions and hash buckets and, for small key sets, the matching pages.
        ``keys`` must contain the key columns, or at least the partition and bucket columns; others are ignored.
        Unknown, null or uncastable keys match nothing. ``keys`` is evaluated up to three times.
        """
        key_columns = [name for name in self.spec.key if name in keys.columns]
        if missing := {*self.spec.bucket_key, self.spec.dated_by} - {
            *key_columns,
            None,
        }:
            raise ValueError(f"looking up {self.spec.name} needs {sorted(missing)}")
        types = field_types(self.spec.fields)
        current_parts = self.parts()
        keys = keys.selectExpr(
            *(f"try_cast({name} AS {types[name]}) AS {name}" for name in key_columns)
        ).dropna()
        reach = self._reach(
            keys,
            (
                self._per_period(keys, current_parts, n_rows="count(*)")
                if current_parts
                else []
            ),
            current_parts,
        )
        return layers.rows_of_keys(self.spec, current_parts, keys, reach).drop(
            *self.spec.hidden_columns
        )

    def with_stored(self, rows: DataFrame, **values: str) -> DataFrame:
        """Left-join :func:`~tallyhouse.session.staged` ``rows`` by key to ``values`` computed from the stored rows.

        The added columns are null for unmatched keys. Stored rows are looked up as in :meth:`upsert`.
        """
        keys = rows.select(*self.spec.key).dropna()
        current_parts = self.parts()
        stats = (
            self._per_period(keys, current_parts, n_rows="count(*)")
            if current_parts
            else []
        )
        key_batch = _ValidatedBatch.of(
            keys,
            _staged_bytes(rows),
            stats,
            self._reach(keys, stats, current_parts),
            current_parts,
        )
        return rows.join(
            self._known(key_batch).select(*self.spec.key, *aliased_columns(**values)),
            list(self.spec.key),
            "left",
        )

    def upsert(
        self,
        batch: DataFrame,
        written_at: datetime,
        *,
        unsent_if_null: Collection[str] = (),
        newer_by: Sequence[str] = (),
        added: Collection[str] = (),
        log_under: date | None = None,
    ) -> WriteResult:
        """Validate ``batch`` and merge it by key; see :func:`~.merge.upserted_rows` and :class:`~.merge.MergeRules`.

        No rows are deleted, and an empty batch writes nothing. Stored rows are found as in :meth:`lookup`. A batch
        that is small relative to its partitions is written as a delta layer, and layers are compacted as they grow,
        so both the rewrites per row and the layers per read are logarithmic. For larger batches, only changed rows
        are written, so restating a long window uses storage only for the changes.

        Args:
            log_under: The date under which to record the batch's changes in the table's change log.

        Raises:
            BatchValidationError: A column is unknown, a required value is missing, a value does not fit its type,
                or a key is duplicated.
        """
        if self.spec.insert_only:
            raise ValueError(f"{self.spec.name} only takes new keys; append to it")
        rules = MergeRules(unsent_if_null, newer_by, added)
        with self._checked(batch, unsent_if_null) as validated:
            if validated.touched or log_under:
                existing_df = self._known(validated)
                merge = partial(
                    upserted_rows,
                    existing_df,
                    validated.rows,
                    self.spec,
                    written_at,
                    rules,
                )
                if log_under:
                    self._log(
                        diff_rows(existing_df, merge(), self.spec),
                        validated.current,
                        log_under,
                        written_at,
                    )
                self._add_changes(merge, validated)
            else:
                self._add_layer(
                    build_insert_rows(validated.rows, self.spec, written_at), validated
                )
        log.info("%s: merged %d rows", self.spec.name, validated.written.rows)
        return validated.written

    def append(self, batch: DataFrame, written_at: datetime) -> WriteResult:
        """Validate ``batch`` and append it to an insert-only table. The caller must ensure all its keys are new."""
        if not self.spec.insert_only:
            raise ValueError(f"{self.spec.name} is not insert-only; upsert into it")
        with self._checked(batch) as validated:
            self._add_layer(
                build_insert_rows(validated.rows, self.spec, written_at), validated
            )
        return validated.written

    def replace(self, batch: DataFrame, written_at: datetime) -> WriteResult:
        """Like :meth:`upsert`, but also delete keys that are missing from ``batch``. For unpartitioned tables only."""
        if self.spec.dated_by:
            raise ValueError(
                f"{self.spec.name} is split by date and cannot be replaced as a whole"
            )
        with self._checked(batch) as validated:
            self._write(
                upserted_rows(
                    self._known(validated), validated.rows, self.spec, written_at
                ),
                0,
                validated.sizes,
            )
        return validated.written

    def compact(self) -> frozenset[str]:
        """Compact each multi-layer partition into one layer and return those partitions. Values are unchanged."""
        current_parts = self._parts_to_write_on()
        periods_to_compact = {
            period
            for period, n in Counter(part.period for part in current_parts).items()
            if n > 1
        }
        if parts := [
            part for part in current_parts if part.period in periods_to_compact
        ]:
            self._write(
                layers.all_rows(self._spark, self.spec, parts), 0, self._sizes(parts)
            )
        return frozenset(periods_to_compact)

    def rows_on_disk(self) -> int:
        """Count the rows in all data files, whether current, shadowed by a later layer or superseded."""
        if not self.folder.exists():
            return 0
        reader = self._spark.read.schema(f"{CREATED_AT} timestamp").option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.folder.path).count()

    def _read(
        self, parts: Sequence[PartitionVersion], days: DateRange = ALL_DAYS
    ) -> DataFrame:
        rows = layers.all_rows(self._spark, self.spec, parts).drop(
            *self.spec.hidden_columns
        )
        return (
            rows if days == ALL_DAYS else rows.filter(days.covers(self.spec.dated_by))
        )

    def _parts_in(self, days: DateRange) -> list[PartitionVersion]:
        if days == ALL_DAYS:
            return self.parts()
        if not self.spec.dated_by:
            raise ValueError(
                f"{self.spec.name} is not split by date; filter its rows instead"
            )
        return pruning.parts_in(self.parts(), days)

    def _parts_to_write_on(self) -> list[PartitionVersion]:
        if self._pinned is not None:
            raise ValueError(
                f"{self.spec.name} belongs to a snapshot, which is for reading only"
            )
        return self.parts()

    @contextmanager
    def _checked(
        self, batch: DataFrame, unsent_if_null: Collection[str] = ()
    ) -> Iterator[_ValidatedBatch]:
        """Stage and validate the batch. One pass collects error counts and pruning stats, one row per partition."""
        current_parts = self._parts_to_write_on()
        with staged(self._spark, self._conform(batch, unsent_if_null)) as rows:
            size = _staged_bytes(rows)
            reject_aggs = {
                reason: f"count_if({REJECT_REASON} = {literal(reason)})"
                for reason in ROW_REJECT_REASONS
            }
            error_aggs = {reason: f"sum({reason})" for reason in ROW_REJECT_REASONS} | {
                DUPLICATE_KEY: "count_if(_copies > 1)"
            }
            per_key = (rows.coalesce(1) if size < _ONE_TASK_BYTES else rows).groupBy(
                *self.spec.by_source.key
            )
            per_key = per_key.agg(*aliased_columns(_copies="count(*)", **reject_aggs))
            stats = self._per_period(
                per_key, current_parts, n_rows="sum(_copies)", **error_aggs
            )
            if error_counts := sum(
                (
                    Counter({reason: row[reason] for reason in error_aggs})
                    for row in stats
                ),
                Counter(),
            ):
                raise BatchValidationError(self.spec.name, dict(error_counts))
            yield _ValidatedBatch.of(
                rows,
                size,
                stats,
                self._reach(rows.select(*self.spec.key), stats, current_parts),
                current_parts,
            )

    def _conform(self, batch: DataFrame, unsent_if_null: Collection[str]) -> DataFrame:
        batch_columns = set(batch.columns)
        allowed_columns = field_types(self.spec.batch_fields).keys()
        required_columns = {
            field.name
            for field in self.spec.fields
            if field.default is None and not field.nullable
        }
        error_counts = {
            f"unknown column {name}": 1
            for name in sorted(batch_columns - allowed_columns)
        }
        error_counts |= {
            f"missing column {name}": 1
            for name in sorted((required_columns | set(self.spec.key)) - batch_columns)
        }
        if error_counts:
            raise BatchValidationError(self.spec.name, error_counts)
        return conform_to_schema(batch, self.spec.allowing_null(unsent_if_null))

    def _per_period(
        self,
        keys: DataFrame,
        current_parts: Sequence[PartitionVersion],
        **agg_exprs: str,
    ) -> list[Row]:
        n_buckets = max((part.buckets for part in current_parts), default=1)
        agg_exprs["buckets"] = (
            f"collect_set({layers.bucket_id_expr(self.spec, n_buckets)})"
            if n_buckets > 1
            else "array(0)"
        )
        if day := self.spec.dated_by:
            agg_exprs |= {
                "first_day": f"min(unix_date({day}))",
                "last_day": f"max(unix_date({day}))",
            }
        period_expr = self._period_of_row({part.period for part in current_parts})
        return (
            keys.groupBy(*aliased_columns(_period=period_expr))
            .agg(*aliased_columns(**agg_exprs))
            .collect()
        )

    def _reach(
        self,
        keys: DataFrame,
        stats: Sequence[Row],
        current_parts: Sequence[PartitionVersion],
    ) -> Reach:
        buckets = {row["_period"]: row.buckets for row in stats}
        n_keys = sum(row.n_rows for row in stats)
        has_few_keys = n_keys <= pruning.FEW_KEYS
        exceeds_broadcast_limit = n_keys > layers.BROADCAST_ROWS
        if (
            has_few_keys
            and self._sizes(
                part for part in current_parts if part.period in buckets
            ).total()
            >= _ONE_TASK_BYTES
        ):
            return Reach(buckets, pruning.key_condition(keys))
        if not (self.spec.dated_by and stats):
            return Reach(buckets, "true", exceeds_broadcast_limit)
        date_bounds = min(row.first_day for row in stats), max(
            row.last_day for row in stats
        )
        min_date, max_date = (f"date_from_unix_date({day})" for day in date_bounds)
        return Reach(
            buckets,
            f"{self.spec.dated_by} BETWEEN {min_date} AND {max_date}",
            exceeds_broadcast_limit,
        )

    def _known(self, validated: _ValidatedBatch) -> DataFrame:
        """Read the existing rows to join with a batch.

        If a batch is too large to broadcast and not much smaller than its partitions, rows are not filtered by key,
        as that would repeat the same join. Tables with a conflict policy are always filtered, because their merge
        retains every input row.
        """
        keys = validated.rows.select(*self.spec.key)
        reach = validated.reach
        may_skip_key_filter = reach.is_wide and not self.spec.rivalry
        if may_skip_key_filter and self._sizes(
            validated.touched
        ).total() <= LAYER_RATIO * sum(validated.sizes.values()):
            existing_df = layers.rows_to_shuffle(
                self._spark, self.spec, validated.touched
            )
            return reach.joinable(existing_df.filter(reach.condition))
        return reach.joinable(
            layers.rows_of_keys(self.spec, validated.current, keys, reach)
        )

    def _add_changes(
        self, merge: Callable[..., DataFrame], validated: _ValidatedBatch
    ) -> None:
        """Write a merge result. For large merges, only the changed rows determine the target layer and partitions."""
        if (
            not validated.touched
            or self._placement(validated)[1].total() < SIFTED_BYTES
        ):
            self._add_layer(merge(), validated)
            return
        with staged(self._spark, merge(changed_only=True)) as rows:
            stats = self._per_period(rows, validated.current, n_rows="count(*)")
            self._add_layer(
                rows,
                _ValidatedBatch.of(
                    rows, _staged_bytes(rows), stats, validated.reach, validated.current
                ),
            )

    def _add_layer(self, rows: DataFrame, validated: _ValidatedBatch) -> None:
        """Write the batch's new rows as a layer, compacting into it the lower layers that are not much larger."""
        if not validated.written.rows:
            return
        layer, sizes = self._placement(validated)
        if parts_to_compact := [
            part for part in validated.touched if part.layer >= layer
        ]:
            read = (
                layers.rows_to_shuffle if validated.reach.is_wide else layers.all_rows
            )
            existing_df = read(self._spark, self.spec, parts_to_compact)
            incoming_df = validated.reach.joinable(validated.rows)
            untouched_df = (
                existing_df
                if self.spec.insert_only
                else get_untouched_rows(existing_df, incoming_df, self.spec)
            )
            rows = rows.unionByName(untouched_df)
        self._write(rows, layer, sizes)

    def _placement(self, validated: _ValidatedBatch) -> tuple[int, Counter[str]]:
        """Return the batch's target layer and its bytes per partition, including the layers compacted into it."""
        affected_parts = validated.touched
        sizes = Counter(validated.sizes)
        layer = max((part.layer + 1 for part in affected_parts), default=0)
        while layer:
            lower_layer_sizes = self._sizes(
                part for part in affected_parts if part.layer == layer - 1
            )
            if lower_layer_sizes.total() > LAYER_RATIO * sizes.total():
                break
            sizes.update(lower_layer_sizes)
            layer -= 1
        return layer, sizes

    def _sizes(self, parts: Iterable[PartitionVersion]) -> Counter[str]:
        sizes = Counter()
        for part in parts:
            sizes[part.period] += Folder(self._spark, part.path).size()
        return sizes

    def _log(
        self,
        entries: DataFrame,
        current_parts: Sequence[PartitionVersion],
        day: date,
        written_at: datetime,
    ) -> None:
        base_version = max((part.number for part in current_parts), default=0)
        metadata_columns = aliased_columns(
            date=literal(day),
            table_name=literal(self.spec.name),
            based_on=literal(base_version),
        )
        self._warehouse[change_log_spec(self.spec)].upsert(
            entries.select("*", *metadata_columns), written_at
        )

    def _write(self, rows: DataFrame, layer: int, sizes: Mapping[str, int]) -> None:
        """Write a new version. The largest of the estimated partition ``sizes`` determines the bucket count."""
        n_buckets = (
            1
            << (
                max(sizes.values(), default=0) // self._warehouse.bucket_bytes
            ).bit_length()
        )
        n_buckets = min(n_buckets, _MOST_BUCKETS)
        total_bytes = sum(sizes.values())
        partition_columns, date_columns = (
            ([PERIOD], [self.spec.dated_by]) if self.spec.dated_by else ([], [])
        )
        if partition_columns:
            rows = rows.select(
                "*", *aliased_columns(**{PERIOD: self._period_of_row(sizes)})
            )

        if n_buckets > 1:
            # Assign one task per output file. With hash partitioning, collisions would make one task sort several.
            periods = f"array({', '.join(map(literal, sorted(sizes)))})"
            period_index = (
                f"int(array_position({periods}, {PERIOD}) - 1)"
                if partition_columns
                else "0"
            )
            task_id_expr = f"{period_index} * {n_buckets} + {layers.bucket_id_expr(self.spec, n_buckets)}"
            rows = rows.repartitionById(n_buckets * len(sizes), F.expr(task_id_expr))
        elif total_bytes < _ONE_TASK_BYTES and len(sizes) <= 2:
            rows = rows.coalesce(1)
        elif partition_columns:
            # Rebalancing splits large partitions, but coalesces many small ones into one task that writes every file.
            is_small = total_bytes < _SMALL_WRITE_BYTES
            rows = (
                rows.repartition(_SMALL_WRITE_TASKS, PERIOD)
                if is_small
                else rows.hint("rebalance", PERIOD)
            )

        sort_columns = dict.fromkeys(
            [*date_columns, *self.spec.bucket_key, *self.spec.key]
        )
        if n_buckets > 1:
            writer = rows.write.bucketBy(n_buckets, *self.spec.bucket_key).sortBy(
                *sort_columns
            )
        else:
            writer = rows.sortWithinPartitions(*partition_columns, *sort_columns).write
        writer = writer.partitionBy(partition_columns).option(
            "parquet.page.row.count.limit", pruning.PAGE_ROWS
        )
        version = versions.write_version(self.folder, writer, layer, n_buckets)
        if self._warehouse.retention:
            self._warehouse.retention.after_write(self.folder, version)

    def _period_of_row(self, stored_periods: Collection[str]) -> str:
        if not self.spec.dated_by:
            return literal(WHOLE_TABLE)
        length = max(
            map(len, stored_periods),
            default=PERIOD_LENGTHS[self.spec.period or self._warehouse.period],
        )
        return f"left(CAST({self.spec.dated_by} AS STRING), {length})"


def _staged_bytes(rows: DataFrame) -> int:
    return sum(
        Folder(rows.sparkSession, unquote(file)).parent.size()
        for file in rows.inputFiles()[:1]
    )

"""Merge-on-read over a table's layers, for full scans and key lookups.

Both join stored rows to keys in a way that avoids shuffling the stored rows. Small key sets are broadcast; large
ones are shuffled to match a large part's hash buckets. Join hints guide this choice because Spark estimates size
from compressed bytes and would otherwise collect hundreds of thousands of rows on the driver for every join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.files import Folder
from tallyhouse.functions.sql import literal, aliased_columns
from tallyhouse.operators.rows import latest_per_key, create_literal_df, union_by_name
from tallyhouse.session import catalog_entry
from tallyhouse.warehouse.merge import get_untouched_rows
from tallyhouse.warehouse.spec import TableSpec, field_types
from tallyhouse.warehouse.versions import PartitionVersion

# Partitions share one join, whose keys may be broadcast, while their upper layers' combined size is within this limit.
SHARED_JOIN_BYTES = 1 << 20
# If a batch or lookup exceeds this row count, neither its keys nor the matching stored rows are broadcast.
BROADCAST_ROWS = 10_000


class Reach(NamedTuple):
    """Pruning and join strategy information for a set of lookup keys.

    Attributes:
        buckets: The keys' bucket IDs per partition, based on the highest bucket count among the table's parts.
        condition: A SQL predicate that matching rows satisfy, used for Parquet predicate pushdown.
        is_wide: Whether there are too many keys to broadcast.
    """

    buckets: Mapping[str, Collection[int]]
    condition: str
    is_wide: bool = False

    def joinable(self, rows: DataFrame) -> DataFrame:
        """Add a sort-merge join hint to ``rows`` if there are too many keys to broadcast."""
        return rows.hint("merge") if self.is_wide else rows


def bucket_id_expr(spec: TableSpec, n_buckets: int) -> str:
    """Return the SQL expression for the bucket ID that Spark assigns to a row.

    Bucket counts are powers of two, so the ID for a smaller count is this ID modulo that count.
    """
    return f"pmod(hash({', '.join(spec.bucket_key)}), {n_buckets})"


def all_rows(
    spark: SparkSession, spec: TableSpec, parts: Sequence[PartitionVersion]
) -> DataFrame:
    """Return the current row for each key, taken from the highest layer in ``parts`` that contains it."""
    if spec.insert_only:
        return _fill_defaults(read_parts(spark, spec, parts), spec)
    layers_by_period = defaultdict(list)
    for part in parts:
        layers_by_period[part.period].append(part)

    def scan_parts(selected_parts: Sequence[PartitionVersion]) -> DataFrame:
        return (
            _read_bucketed(spark, spec, *selected_parts)
            if len(selected_parts) == 1
            else read_parts(spark, spec, selected_parts)
        )

    layer_dfs = [scan_parts([layers[-1] for layers in layers_by_period.values()])]
    for group, size_bytes in _group_for_joins(
        spark, [layers for layers in layers_by_period.values() if len(layers) > 1]
    ):
        for level in range(max(map(len, group)) - 1):
            lower_parts = [layers[level] for layers in group if layers[level + 1 :]]
            upper_df = read_parts(
                spark, spec, [part for layers in group for part in layers[level + 1 :]]
            )
            upper_df = (
                upper_df.hint("shuffle_hash")
                if size_bytes > SHARED_JOIN_BYTES
                else upper_df
            )
            layer_dfs.append(
                get_untouched_rows(
                    scan_parts(lower_parts), upper_df.select(*spec.key), spec
                )
            )
    return _fill_defaults(union_by_name(layer_dfs), spec)


def rows_of_keys(
    spec: TableSpec, parts: Sequence[PartitionVersion], keys: DataFrame, reach: Reach
) -> DataFrame:
    """Return the rows of :func:`all_rows` that match a row in ``keys`` on all of its columns.

    Only the relevant buckets are read, and each layer is filtered to the keys before the layers are combined.
    """
    spark, paths, layer_scans = keys.sparkSession, defaultdict(list), []
    parts = [part for part in parts if part.period in reach.buckets]
    for part in parts:
        bucket_ids = {bucket % part.buckets for bucket in reach.buckets[part.period]}
        if part.buckets == 1:
            paths[part.layer].append(part.path)
        elif 2 * len(bucket_ids) > part.buckets:
            layer_scans.append((part.layer, _read_bucketed(spark, spec, part)))
        else:
            files = Folder(spark, part.path).find("part-*")
            paths[part.layer] += [
                f"{part.path}/{name}"
                for (name,) in files
                if _parse_bucket_id(name) in bucket_ids
            ]
    layer_scans += [
        (layer, _read_parquet(spark, spec, layer_paths))
        for layer, layer_paths in paths.items()
    ]

    matched_df = union_by_name(
        rows.filter(reach.condition)
        .join(reach.joinable(keys), keys.columns, "left_semi")
        .select("*", *aliased_columns(_layer=literal(layer)))
        for layer, rows in layer_scans or [(0, _read_parquet(spark, spec, []))]
    )
    needs_dedup = not spec.insert_only and len(parts) > len(
        {part.period for part in parts}
    )
    latest_df = (
        latest_per_key(matched_df, spec.key, ["_layer"]) if needs_dedup else matched_df
    )
    return _fill_defaults(latest_df.selectExpr(*field_types(spec.stored_fields)), spec)


def rows_to_shuffle(
    spark: SparkSession, spec: TableSpec, parts: Sequence[PartitionVersion]
) -> DataFrame:
    """Return :func:`all_rows` without bucketing, for a join with a similarly sized DataFrame.

    A low bucket count would otherwise limit the join's parallelism to one task per bucket.
    """
    return all_rows(spark, spec, [part._replace(buckets=1) for part in parts])


def read_parts(
    spark: SparkSession, spec: TableSpec, parts: Sequence[PartitionVersion]
) -> DataFrame:
    """Read all rows in ``parts``, including those superseded by a higher layer."""
    return _read_parquet(spark, spec, [part.path for part in parts])


def _group_for_joins(
    spark: SparkSession, piles: Sequence[list[PartitionVersion]]
) -> Iterator[tuple[list[list[PartitionVersion]], int]]:
    group, total_bytes = [], 0
    for layers in piles:
        size_bytes = sum(Folder(spark, part.path).size() for part in layers[1:])
        if group and total_bytes + size_bytes > SHARED_JOIN_BYTES:
            yield group, total_bytes
            group, total_bytes = [], 0
        group = [*group, layers]
        total_bytes = total_bytes + size_bytes
    if group:
        yield group, total_bytes


def _read_bucketed(
    spark: SparkSession, spec: TableSpec, part: PartitionVersion
) -> DataFrame:
    """Read ``part`` as a bucketed table, enabling shuffle-free key joins and bucket pruning on a single-column key."""
    if part.buckets == 1:
        return read_parts(spark, spec, [part])
    with catalog_entry(spark) as table_name:
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(spec.bucket_key)}) INTO {part.buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({_schema_ddl(spec)}) USING parquet {bucket_clause} LOCATION {literal(part.path)}"
        )
        return spark.table(table_name)


def _parse_bucket_id(file_name: str) -> int:
    """Parse the bucket ID from a Spark file name, e.g. 7 from ``part-00000-<id>_00007.c000.snappy.parquet``."""
    return int(file_name.partition(".")[0].rpartition("_")[2])


def _read_parquet(
    spark: SparkSession, spec: TableSpec, paths: Sequence[str]
) -> DataFrame:
    if not paths:
        return create_literal_df(spark, field_types(spec.stored_fields), [])
    return spark.read.schema(_schema_ddl(spec)).parquet(*sorted(paths))


def _schema_ddl(spec: TableSpec) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in spec.stored_fields)


def _fill_defaults(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return rows.fillna(spec.added_defaults) if spec.added_defaults else rows

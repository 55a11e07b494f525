"""DataFrame helpers shared by all sources for filtering, combining, deduplicating and ranking rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.sql import literal, aliased_columns, struct_of
from tallyhouse.session import checkpoint_df

_SALT_BUCKETS = 256


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns, such as parsed JSON or numbers, without predicate pushdown.

    Catalyst pushes a regular filter below the projection it depends on by inlining that projection's
    expressions, so everything would be parsed at least twice. A generator is not pushed down.
    """
    return df.selectExpr(
        "*", f"explode(IF({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")


def create_literal_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Sequence[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame from SQL literals. Unlike ``createDataFrame``, reading it starts no Python workers."""
    values = ", ".join(
        f"({', '.join(map(literal, row))})" for row in rows or [[None] * len(schema)]
    )
    columns = ", ".join(
        f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in schema.items()
    )
    return spark.sql(
        f"SELECT {columns} FROM VALUES {values} AS given({', '.join(schema)}) LIMIT {len(rows)}"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left-join ``df``, which may be heavily skewed on ``key``, with ``lookup``, which has one row per key.

    Adaptive query execution splits a hot key only if both sides come directly from the join's own shuffle, and a
    lookup that was just aggregated by the key skips that shuffle. Wrapping the join key in a struct forces it.
    """
    keyed_lookup = lookup.selectExpr(
        f"{struct_of(key)} AS _key", f"* EXCEPT ({', '.join(key)})"
    )
    return df.join(keyed_lookup, F.expr(f"{struct_of(key)} = _key"), "left").drop(
        "_key"
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    This uses an aggregation, so each task shuffles at most one row per key regardless of skew.
    """
    value_columns = [name for name in df.columns if name not in key]
    latest_expr = f"max_by({struct_of(value_columns)}, {struct_of(order_by)})"
    return (
        df.groupBy(*key)
        .agg(*aliased_columns(_last=latest_expr))
        .selectExpr(*key, "_last.*")
    )


def with_row_number(sorted_df: DataFrame, column_name: str) -> DataFrame:
    """Add a 1-based row number in the existing sort order, without moving all rows to a single partition.

    Each sorted partition numbers its own rows, offset by the total size of the preceding partitions.
    """
    id_columns = aliased_columns(
        _part="spark_partition_id()", _id="monotonically_increasing_id()"
    )
    with_ids = checkpoint_df(sorted_df.select("*", *id_columns))
    partition_stats = with_ids.groupBy("_part").agg(
        *aliased_columns(_size="count(*)", _last="max(_id)")
    )
    offsets = partition_stats.selectExpr(
        "_part", "sum(_size) OVER (ORDER BY _part) - _last AS _shift"
    )
    return with_ids.join(offsets, "_part").select(
        *sorted_df.columns, *aliased_columns(**{column_name: "_id + _shift"})
    )


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order_by``, with a 1-based ``rank`` column.

    Spark limits each group to ``k`` rows per task before the shuffle, but only up to a configured threshold
    for ``k``. Above it, a salted first pass does the same, so a skewed group is never processed in a single task.
    """

    def rank_and_limit(
        candidates: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return candidates.withColumn("rank", rank).filter(f"rank <= {k}")

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df, [*group_by, F.pmod(F.xxhash64(*df.columns), _SALT_BUCKETS)]
        ).drop("rank")
    return rank_and_limit(df, group_by)

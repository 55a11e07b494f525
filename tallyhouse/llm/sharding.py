"""Shard assignment using rendezvous hashing.

Each record is assigned to the shard with the highest score for its key. A score depends only on the key, the seed
and that shard. Adding a shard therefore only moves records into it, removing one only moves records out of it,
and all other assignments are unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tallyhouse.llm.batches import unique_column_name
from tallyhouse.llm.ranking import with_exclusive_running_total
from tallyhouse.session import checkpoint_df


def shard_for_key(key: Column, shards: int | Sequence[float], seed: int = 0) -> Column:
    """Return the shard index for ``key``.

    ``shards`` is either a number of equally weighted shards or one weight per shard. A shard's expected share is
    proportional to its weight; set it to 0 to remove the shard without renumbering the others. Keys are hashed as
    strings, so widening an integer column does not change assignments. Null is treated as a regular key.
    """
    weights = (
        [1.0] * shards
        if isinstance(shards, int)
        else [float(weight) for weight in shards]
    )
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "shards need finite weights that are not negative, and one above 0"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), key.cast("string"), shard), 12)
            + 0.5
        ) / 2**52
        return F.struct((weight / -F.ln(uniform)).alias("score"), shard.alias("shard"))

    weights_array = F.expr(f"array({', '.join(f'{weight!r}D' for weight in weights)})")
    return F.array_max(F.transform(weights_array, score_shard))["shard"]


def assign_shards(
    docs: DataFrame, shards: int | Sequence[float], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard`` (see :func:`shard_for_key`) and ``slot``, a contiguous zero-based row index within each shard.

    Rows with the same ``key`` share a shard. Slots are ordered by a seeded hash of the key and ``doc_id``, if present,
    so the shuffled order is deterministic and a hot key's rows are numbered across many tasks. Rows that tie on both,
    including nulls, get consecutive slots in unspecified order.
    """
    sharded_df = docs.withColumn("shard", shard_for_key(docs[key], shards, seed))
    column_names = dict.fromkeys(
        name for name in ("doc_id", key) if name == key or name in docs.columns
    )
    sort_keys = [sharded_df[name].cast("string") for name in column_names]
    return with_exclusive_running_total(
        sharded_df,
        "slot",
        F.lit(1),
        sharded_df["shard"],
        F.xxhash64(*sort_keys, F.lit(seed)),
        *sort_keys,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet to a new ``path``, partitioned as ``shard=<n>``.

    Multiple tasks write each shard; reading its files in name order yields rows in slot order. Empty shards have no
    partition directory, so an empty input produces none.
    """
    _create_sorted_writer(sharded_df).parquet(path)


def create_shuffled_shard_writer(
    df: DataFrame, shards: int | Sequence[float], seed: int = 0
) -> DataFrameWriter:
    """Create a writer with the :func:`write_shards` layout that shards duplicate rows (as in a mix) independently.

    Rows are keyed by input position, so the output is reproducible only for the same files and splits.
    """
    row_id_col = unique_column_name(df, "place")
    indexed_df = checkpoint_df(
        df.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    return _create_sorted_writer(
        assign_shards(indexed_df, shards, row_id_col, seed).drop(row_id_col)
    )


def _create_sorted_writer(sharded_df: DataFrame) -> DataFrameWriter:
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return sorted_df.write.partitionBy("shard")

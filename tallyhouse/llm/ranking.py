"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import columns_except

# Each group is split into 4,096 buckets by the high bits of its sort hash.
_BUCKET_BITS = 12


def with_exclusive_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_key: Column,
    sort_hash: Column,
    *tiebreakers: Column,
) -> DataFrame:
    """Add ``output_col``: the sum of ``amount`` over the preceding rows with the same ``group_key``.

    Rows are ordered by the 64-bit ``sort_hash``, then by ``tiebreakers``. A window over a whole group would sort it
    in one task. Instead, each hash bucket is sorted separately and offset by the total of the preceding buckets.
    """
    bucket = F.struct(
        group_key.alias("group"),
        F.shiftright(sort_hash, 64 - _BUCKET_BITS).alias("number"),
    )
    totals_df = df.groupBy(bucket.alias("band")).agg(F.sum(amount).alias("total"))
    cumulative_total = F.sum("total").over(
        Window.partitionBy("band.group").orderBy("band.number")
    )
    offsets_df = totals_df.select(
        "band", (cumulative_total - F.col("total")).alias("start")
    )

    bucket_window = (
        Window.partitionBy(offsets_df["band"])
        .orderBy(sort_hash, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    exclusive_total = offsets_df["start"] + F.sum(amount).over(bucket_window) - amount
    return df.join(offsets_df, bucket == offsets_df["band"]).select(
        *columns_except(df, output_col), exclusive_total.alias(output_col)
    )

"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import aliased_columns

# Log-scale buckets (bands) per power of two. The bigint range spans about 16,000 buckets, each under 1% wide.
_BANDS_PER_OCTAVE = 128


def aggregate_with_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Compute ``row_count``, the sums of ``sum_cols`` and the exact ``median`` of ``value_col`` per group.

    Spark's built-in ``median`` holds all of a group's distinct values in one task's memory. This function
    first counts values in log-scale buckets, then sorts only the distinct values in the one or two buckets
    that contain the median. ``group_cols`` and ``value_col`` must not contain nulls.
    """
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    bucket_expr = f"bigint(signum({value_col}) * log2(abs(double({value_col})) + 1) * {_BANDS_PER_OCTAVE})"
    sum_exprs = {name: f"sum({name})" for name in sum_cols}
    histogram = df.groupBy(
        *group_cols, *aliased_columns(_value=value_col, _band=bucket_expr)
    ).agg(*aliased_columns(_copies="count(*)", **sum_exprs))
    contains_median = (
        "_reached - _copies <= row_count DIV 2 AND _reached >= (row_count + 1) DIV 2"
    )
    median_buckets = (
        histogram.groupBy(*group_cols, "_band")
        .agg(*aliased_columns(_copies="sum(_copies)", **sum_exprs))
        .selectExpr(
            *group_cols,
            "_band",
            "_copies",
            f"sum(_copies) OVER ({partition_clause} ORDER BY _band) AS _reached",
            f"sum(_copies) OVER ({partition_clause}) AS row_count",
            *(
                f"{expr} OVER ({partition_clause}) AS {name}"
                for name, expr in sum_exprs.items()
            ),
        )
        .filter(contains_median)
        .selectExpr(
            *group_cols, "_band", "_reached - _copies AS _below", "row_count", *sum_cols
        )
    )
    return (
        histogram.drop(*sum_cols)
        .join(median_buckets, [*group_cols, "_band"])
        .selectExpr(
            "*",
            f"_below + sum(_copies) OVER ({partition_clause}, _band ORDER BY _value) AS _reached",
        )
        .filter(contains_median)
        .groupBy(*group_cols, "row_count", *sum_cols)
        .agg(*aliased_columns(median="avg(_value)"))
    )

"""Order-dependent operations over each key's rows that tolerate heavy key skew.

A window partitioned by the key alone would sort all its rows in one task. Instead, rows are split into time
slices. Most work happens within a slice, and only boundary rows are compared across slices.
The number of boundary rows depends on the time span, not on the data volume. For bursty data, slices come
from range partitioning instead of fixed time intervals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import aliased_columns, struct_of
from tallyhouse.functions.times import MICROS_PER_SECOND

# Shorter slices hold fewer rows but add more boundaries. A key with 10^12 rows per year has two million rows
# per one-minute slice, and a million boundary rows in total.
SLICE_SECONDS = 60


def with_slice(
    df: DataFrame, key: str, order_by: Sequence[str], slice_seconds: int | None
) -> DataFrame:
    """Add a ``slice`` column that is non-decreasing in ``order_by`` within each key and equal for tied rows.

    Args:
        slice_seconds: Slice duration; requires ``order_by`` to start with epoch microseconds. If None, slices are
            range partitions of similar size, which split even an instantaneous burst but cost an extra shuffle.
    """
    if slice_seconds is None:
        return df.repartitionByRange(key, *order_by).select(
            "*", *aliased_columns(slice="spark_partition_id()")
        )
    return df.select(
        "*",
        *aliased_columns(
            slice=f"{order_by[0]} DIV {slice_seconds * MICROS_PER_SECOND}"
        ),
    )


def with_next_values(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_columns: Sequence[str],
    slice_seconds: int | None = None,
) -> DataFrame:
    """Add ``next``, a struct of ``value_columns`` from the key's next row, or null on its last row.

    Args:
        order_by: Columns that define a total ordering of each key's rows.
        slice_seconds: See :func:`with_slice`.
    """
    lead_expr = f"lead({struct_of(value_columns)})"
    order_clause = f"ORDER BY {', '.join(order_by)}"
    slice_window = f"OVER (PARTITION BY {key}, slice {order_clause})"
    with_slice_lead = with_slice(df, key, order_by, slice_seconds).select(
        "*",
        *aliased_columns(
            _next=f"{lead_expr} {slice_window}",
            _opens=f"row_number() {slice_window} = 1",
        ),
    )
    # Boundary rows share the partition where `_lane` is null, so a slice's last row precedes the next slice's first.
    with_lane = with_slice_lead.select(
        "*", *aliased_columns(_lane="IF(_opens OR _next IS NULL, NULL, slice)")
    )
    cross_slice_lead = f"{lead_expr} OVER (PARTITION BY {key}, _lane {order_clause})"
    return with_lane.select(
        *df.columns, *aliased_columns(next=f"coalesce(_next, {cross_slice_lead})")
    )

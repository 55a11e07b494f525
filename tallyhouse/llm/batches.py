"""Apply NumPy functions to DataFrame columns in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import offsets_of, is_run_start
from tallyhouse.session import apply_defaults

BATCH_BYTES = 4 << 20
# Intermediate arrays are tens of times larger than the input text and are allocated outside the executor heap.
BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each string to bytes, mapping nulls to empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_string_array(
    texts: Sequence[bytes], nulls: np.ndarray | None = None
) -> pa.Array:
    """Convert bytes to an Arrow string array without validation, since Spark also allows invalid UTF-8 in strings."""
    return pa.array(texts, pa.binary(), mask=nulls).view(pa.string())


def iter_slices(values: pa.Array, target_size: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a string or list array into slices of about ``target_size`` bytes or elements.

    A slice may exceed the target, but by less than the length of its last value.
    """
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    starts = np.flatnonzero(
        is_run_start(offsets_of(lengths)[:-1] // target_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    input_cols: Sequence[Column | str],
    schema: str,
    slice_size: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to Arrow arrays of ``input_cols``.

    Only ``input_cols`` are sent to Python, where they are sliced by the size of the first column. Does not shuffle.
    """
    apply_defaults(df.sparkSession, BATCH_DEFAULTS)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in iter_slices(columns[0], slice_size):
            outputs = func(*(column[row_slice] for column in columns))
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(outputs, fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    # With a plain projection, predicate pushdown would copy the UDF into filters on its output and evaluate it twice.
    generator_expr = F.inline(
        F.array(F.arrow_udf(process_batch, return_type)(*input_cols))
    )
    temp_names = [unique_column_name(df, f"new_{i}") for i in range(len(fields))]
    result_df = df.select("*", generator_expr.alias(*temp_names))
    return result_df.withColumns(
        dict(zip(return_type.names, map(F.col, temp_names)))
    ).drop(*temp_names)


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``, quoted and bound to ``df`` so they stay unambiguous after a join."""
    return [df["`" + name.replace("`", "``") + "`"] for name in df.drop(*names).columns]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name

"""PCA whitening: centre embeddings, project them onto their principal axes and scale them to unit variance.

Each task reduces blocks of centred rows to a triangular QR factor, and the factors are merged by tree reduction.
The result is one matrix the size of the covariance matrix, whose axes :mod:`tallyhouse.llm.bidiagonal` computes.
The covariance matrix itself is never formed, since that would square the condition number.

A vector is *valid* if it has the table's most common length (the larger on a tie) and all its entries are finite.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import offsets_of
from tallyhouse.llm.batches import BATCH_DEFAULTS, with_arrow_columns
from tallyhouse.llm.bidiagonal import principal_axes
from tallyhouse.session import apply_defaults

# Maximum number of factors per merge. The fan-in is reduced if their combined size would exceed the byte limit.
MERGE_FACTORS, MERGE_BYTES = 64, 64 << 20
_FACTORS = "part long, n long, origin array<double>, offset array<double>, triangle array<double>"


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted to ``n`` vectors. Variances are population variances (divided by ``n``).

    Attributes:
        origin, offset: Sum to the mean. Stored separately to preserve precision when the mean far exceeds the spread.
        axes: The principal axes, as one unit column vector per component.
        variances: The variance along each axis, in descending order.
        total_variance: The variance summed over all dimensions.
        identity_error: The maximum absolute difference between the whitened covariance and the identity matrix.
    """

    n: int
    origin: np.ndarray
    offset: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (
            (vectors - self.origin - self.offset) @ self.axes / np.sqrt(self.variances)
        )


def fit_whitening(
    rows: DataFrame, n_components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit the top ``n_components`` (all by default) to the valid vectors and measure the whitening error on them.

    Vectors are not deduplicated. Zero-variance directions are dropped, so an empty table or a single vector
    yields no components. When variances are tied, an arbitrary orthogonal basis of their subspace is used.
    The input is scanned three times, so pass a materialised table.
    """
    if n_components is not None and n_components < 1:
        raise ValueError("n_components must be at least 1")
    apply_defaults(rows.sparkSession, BATCH_DEFAULTS)
    vectors = rows.select(
        rows[column].alias("vector"), F.spark_partition_id().alias("part")
    )
    length_counts = vectors.groupBy(F.array_size("vector").alias("length")).agg(
        F.count("*").alias("n"), F.max("part")
    )
    shape_exprs = (
        F.max(F.when(F.col("length") > 0, F.struct("n", "length")))["length"],
        F.max("max(part)") + 1,
    )
    dimensions, n_partitions = (
        value or 0 for value in length_counts.agg(*shape_exprs).first()
    )

    factor = (
        _compute_qr_factor(vectors, dimensions, n_partitions) if dimensions else None
    )
    if factor is None:
        return WhiteningModel(
            0, *np.zeros((2, dimensions)), np.zeros((dimensions, 0)), np.zeros(0), 0.0
        )
    padded_r = np.pad(factor.triangle, ((0, dimensions - len(factor.triangle)), (0, 0)))
    singular_values, axes = principal_axes(padded_r, n_components or dimensions)
    variances = singular_values**2 / factor.n
    model = WhiteningModel(
        factor.n,
        factor.origin,
        factor.offset,
        axes,
        variances[: axes.shape[1]],
        variances.sum(),
    )
    if not axes.size:
        return model
    whitened_r = _compute_qr_factor(
        vectors, dimensions, n_partitions, model.project
    ).triangle
    return replace(
        model,
        identity_error=float(
            np.abs(whitened_r.T @ whitened_r / factor.n - np.eye(axes.shape[1])).max()
        ),
    )


def whiten(
    rows: DataFrame, whitening: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column with one entry per component, or null for non-finite or wrong-length vectors."""

    def whiten_batch(vectors: pa.Array) -> tuple:
        is_valid, block = _filter_valid_vectors(vectors, len(whitening.origin))
        offsets = offsets_of(is_valid * len(whitening.variances))
        return (
            pa.ListArray.from_arrays(
                offsets, whitening.project(block).ravel(), mask=pa.array(~is_valid)
            ),
        )

    return with_arrow_columns(rows, whiten_batch, [column], "whitened array<double>")


def save_whitening(spark: SparkSession, whitening: WhiteningModel, path: str) -> None:
    """Save the model as a new single-row Parquet table, so later vectors can be projected into the same space."""
    fields = vars(whitening).items()
    row = {
        name: [value.ravel() if isinstance(value, np.ndarray) else value]
        for name, value in fields
    }
    spark.createDataFrame(pa.table(row)).coalesce(1).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by :func:`save_whitening`, with no loss of precision."""
    fields = spark.read.parquet(path).first().asDict().items()
    model = WhiteningModel(
        **{
            name: np.array(value, float) if isinstance(value, list) else value
            for name, value in fields
        }
    )
    return replace(
        model, axes=model.axes.reshape(len(model.origin), len(model.variances))
    )


@dataclass(frozen=True)
class _QRFactor:
    """A summary of ``n`` rows: their mean and the triangular factor R from a QR factorisation of the centred rows."""

    n: int
    origin: np.ndarray
    offset: np.ndarray
    triangle: np.ndarray

    @classmethod
    def of_block(cls, block: np.ndarray) -> _QRFactor:
        shifted = block - block[0]
        offset = shifted.mean(axis=0)
        return cls(
            len(block),
            block[0].copy(),
            offset,
            np.linalg.qr(shifted - offset, mode="r"),
        )

    def merged(self, other: _QRFactor) -> _QRFactor:
        """Merge two factors. An extra row for the difference in means recentres both on the combined mean."""
        n = self.n + other.n
        mean_diff = (other.origin - self.origin) + (other.offset - self.offset)
        stacked = np.vstack(
            [self.triangle, other.triangle, math.sqrt(self.n * other.n / n) * mean_diff]
        )
        return _QRFactor(
            n,
            self.origin,
            self.offset + other.n / n * mean_diff,
            np.linalg.qr(stacked, mode="r"),
        )

    def as_row(self, part: int) -> pa.Table:
        values = {
            "n": self.n,
            "origin": self.origin,
            "offset": self.offset,
            "triangle": self.triangle.ravel(),
        }
        return pa.Table.from_pylist([{"part": part, **values}])


def _compute_qr_factor(
    vectors: DataFrame,
    dimensions: int,
    n_partitions: int,
    transform: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> _QRFactor | None:
    """Compute the QR factor of all valid vectors after applying ``transform``, or return None if there are none."""

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = None
        for batch in batches:
            if len(block := _filter_valid_vectors(batch["vector"], dimensions)[1]):
                partition_id = batch["part"][0].as_py()
                factor = _QRFactor.of_block(transform(block))
                acc = acc.merged(factor) if acc else factor
        if acc:
            yield from acc.as_row(partition_id).to_batches()

    def merge_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return _merge_qr_factors(group).as_row(key[0].as_py())

    fan_in = max(2, min(MERGE_FACTORS, MERGE_BYTES // (8 * dimensions**2)))
    factors = vectors.mapInArrow(reduce_partition, _FACTORS)
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        grouped = factors.withColumn("group", F.col("part") % n_partitions).groupBy(
            "group"
        )
        factors = grouped.applyInArrow(merge_group, _FACTORS)
    collected_factors = factors.toArrow()
    return _merge_qr_factors(collected_factors) if len(collected_factors) else None


def _merge_qr_factors(factors: pa.Table) -> _QRFactor:
    factors = factors.sort_by("part")
    columns = (factors[name].to_numpy() for name in ("origin", "offset", "triangle"))
    rows = zip(factors["n"].to_pylist(), *columns)
    return reduce(
        _QRFactor.merged,
        (
            _QRFactor(n, origin, offset, flat_r.reshape(-1, len(origin)))
            for n, origin, offset, flat_r in rows
        ),
    )


def _filter_valid_vectors(
    vectors: pa.ListArray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a matrix with one row per valid vector."""
    is_valid = vectors.value_lengths().fill_null(-1).to_numpy() == dimensions
    entries = (
        vectors.filter(is_valid)
        .flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy(zero_copy_only=False)
    )
    block = entries.reshape(np.count_nonzero(is_valid), dimensions)
    is_finite = np.isfinite(block).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, block[is_finite]

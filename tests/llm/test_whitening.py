"""Test whitening against a dense linear algebra reference, and the SVD solver on numerically difficult spectra."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from tallyhouse.llm import queries, whitening
from tallyhouse.llm.bidiagonal import dqds, principal_axes
from tallyhouse.llm.whitening import (
    fit_whitening,
    load_whitening,
    save_whitening,
    whiten,
)
from tests.support import rows

SPECTRA = {
    "spread": np.linspace(9, 1, 40),
    "graded": np.logspace(0, -11, 40),
    "all equal": np.ones(40),
    "clusters": np.repeat([3, 2, 2 - 1e-14, 1], 10),
    "nearly equal": 1 + np.arange(40) * 1e-11,
    "low rank": np.r_[3, 2, 2, 1, np.zeros(36)],
    "huge": np.linspace(9, 1, 40) * 1e200,
}


def make_matrix_with_spectrum(values, n_rows, seed=0):
    rng = np.random.default_rng(seed)
    left, right = (
        np.linalg.qr(rng.standard_normal((n, len(values))))[0]
        for n in (n_rows, len(values))
    )
    return left * values @ right.T


def assert_principal_axes(matrix, rank):
    values, axes = principal_axes(matrix, len(matrix))
    scale = values[0] or 1
    matrix, values = matrix / scale, values / scale
    assert values == pytest.approx(np.linalg.svd(matrix, compute_uv=False), abs=1e-13)
    assert axes.T @ axes == pytest.approx(np.eye(rank), abs=1e-13)
    assert matrix.T @ matrix @ axes == pytest.approx(
        axes * values[:rank] ** 2, abs=1e-12
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_axes_are_orthonormal_singular_vectors(name):
    assert_principal_axes(
        make_matrix_with_spectrum(SPECTRA[name], 40), np.count_nonzero(SPECTRA[name])
    )


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.integers(1, 7).flatmap(
        lambda n: arrays(
            float, (n, n), elements=st.sampled_from([0.0, 0.0, 1.0, -1.0, 2.0])
        )
    )
)
def test_solver_handles_exact_zeros_and_ties(matrix):
    assert_principal_axes(matrix, np.linalg.matrix_rank(matrix))


def test_tiny_singular_values_have_high_relative_accuracy():
    def count_eigenvalues_below(bound):
        """Count eigenvalues below ``bound`` from the pivot signs, using exact rational arithmetic."""
        count, carry = 0, -bound
        for diag, off_diag in zip(map(Fraction, q), [*map(Fraction, e), 0]):
            count += diag + carry < 0
            carry = carry * off_diag / (diag + carry) - bound
        return count

    rng = np.random.default_rng(1)
    q = 10.0 ** rng.uniform(-40, 0, 12)
    e = 10.0 ** rng.uniform(-40, 0, 11)
    for i, eigenvalue in enumerate(dqds(q, e)[::-1]):
        assert [
            count_eigenvalues_below(Fraction(eigenvalue * (1 + error)))
            for error in (-1e-13, 1e-13)
        ] == [i, i + 1]


def make_embedding_table(vectors, element_type=pa.float64()):
    return pa.table(
        {
            "vec_id": pa.array(range(len(vectors)), "int64"),
            "embedding": pa.array(vectors, pa.list_(element_type)),
        }
    )


@pytest.fixture
def embeddings(spark):
    return lambda vectors: spark.createDataFrame(make_embedding_table(list(vectors)))


def whitened(df, fitted):
    return [vector for _, vector in rows(whiten(df, fitted), "vec_id", "whitened")]


def test_tree_merge_whitens_data_with_numerically_singular_covariance(
    embeddings, monkeypatch
):
    monkeypatch.setattr(whitening, "MERGE_FACTORS", 2)
    vectors = make_matrix_with_spectrum(np.logspace(0, -9, 12), 300)
    df = embeddings(vectors).repartition(7)
    fitted = fit_whitening(df)
    expected = (
        np.linalg.svd(vectors - vectors.mean(axis=0), compute_uv=False) ** 2 / 300
    )
    assert fitted.variances == pytest.approx(expected, rel=1e-5, abs=0)
    assert np.cov(np.array(whitened(df, fitted)).T, bias=True) == pytest.approx(
        np.eye(12), abs=1e-5
    )
    assert 0 < fitted.identity_error < 1e-5


def test_invalid_vectors_yield_null_and_duplicates_are_counted(embeddings):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    df = embeddings([[0.0, 7.0]] * 4 + [[5.0, 7.0], *invalid_vectors])
    conflicting_df = df.select(
        "*",
        *(F.lit("mine").alias(name) for name in ("vector", "part", "n", "whitened")),
    )
    fitted = fit_whitening(conflicting_df, 16)
    assert (fitted.n, list(fitted.variances), list(fitted.explained)) == (
        5,
        [pytest.approx(4)],
        [pytest.approx(1)],
    )
    assert whitened(conflicting_df, fitted) == [[pytest.approx(-0.5)]] * 4 + [
        [pytest.approx(2)]
    ] + [None] * len(invalid_vectors)
    assert whiten(conflicting_df, fitted).columns == conflicting_df.columns


@pytest.mark.parametrize("vectors", [[], [None], [[math.nan]], [[1.0, 2.0]] * 2])
def test_zero_variance_yields_no_components(spark, embeddings, tmp_path, vectors):
    fitted = fit_whitening(embeddings(vectors))
    assert not len(fitted.variances) and not any(whitened(embeddings(vectors), fitted))
    pq.write_table(
        make_embedding_table(vectors, pa.float32()), tmp_path / "embeddings.parquet"
    )
    assert rows(queries.whitened_embeddings(spark, str(tmp_path))) == []


def test_query_matches_eigendecomposition(spark, data_root, tmp_path):
    sample_vectors = pq.read_table(data_root / "sf0.001/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    vectors = sample_vectors + sample_vectors[:1] * 200
    invalid_vectors = [
        None,
        *(
            [bad_value, *vectors[1][1:]]
            for bad_value in (None, math.nan, math.inf, 3e38)
        ),
        [0.5],
    ]
    pq.write_table(
        make_embedding_table(vectors + invalid_vectors, pa.float32()),
        tmp_path / "embeddings.parquet",
    )
    result = np.array(rows(queries.whitened_embeddings(spark, str(tmp_path)))).reshape(
        len(vectors), 16, 7
    )

    quantized = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    distinct = np.unique(quantized, axis=0)
    n = len(distinct)
    scaled_deviations = n * quantized - distinct.sum(axis=0)
    centred = (n * distinct - distinct.sum(axis=0)) / n
    variances, axes = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / n)
    )
    expected = scaled_deviations / n @ axes[:, :16] / np.sqrt(variances[:16])
    expected_exact = [
        [[vec_id, i + 1, n, (deviation**2).sum()] for i in range(16)]
        for vec_id, deviation in enumerate(scaled_deviations)
    ]
    assert result[:, :, :4].tolist() == expected_exact
    assert (
        np.abs(
            result[:, :, 4] - expected * np.sign(expected[0] * result[0, :, 4])
        ).max()
        < 1e-10
    )
    assert np.abs(result[:, :, 5] - variances[:16] / variances.sum()).max() < 1e-14
    assert len(np.unique(result[:, :, 6])) == 1 and result[0, 0, 6] < 1e-13


@pytest.mark.parametrize("n_rows", [0, 1, 30])
def test_save_load_round_trip_preserves_transform(spark, tmp_path, n_rows):
    def to_df(vectors):
        return spark.createDataFrame(
            pa.table({"embedding": pa.array(vectors.tolist(), pa.list_(pa.float64()))})
        )

    vectors = 1e6 + np.random.default_rng(1).standard_normal((40, 5))
    fitted = fit_whitening(to_df(vectors[:n_rows]), 3)
    held_out_df = to_df(vectors[30:])
    save_whitening(spark, fitted, str(tmp_path / "whitening"))
    loaded = load_whitening(spark, str(tmp_path / "whitening"))
    assert all(
        np.array_equal(value, vars(loaded)[name])
        for name, value in vars(fitted).items()
    )
    assert rows(whiten(held_out_df, loaded)) == rows(whiten(held_out_df, fitted))

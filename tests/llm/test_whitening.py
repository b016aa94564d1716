"""Tests for whitening against NumPy's covariance and full eigendecomposition."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.llm import eigen, queries
from plumbline.llm.covariance import compute_moments
from plumbline.llm.whitening import WhiteningModel, fit_whitening, whiten
from tests.compare import assert_rows, executed_plan
from tests.llm.corpus import hypothesis_settings

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def assert_top_eigenpairs(matrix: np.ndarray, k: int) -> None:
    eigenvalues, eigenvectors = eigen.leading_eigenpairs(matrix, k)
    tolerance = 1e-12 * np.abs(matrix).max()
    assert np.allclose(
        eigenvalues, np.linalg.eigvalsh(matrix)[::-1][:k], rtol=0, atol=tolerance
    )
    assert np.allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, rtol=0, atol=tolerance
    )
    assert np.allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), rtol=0, atol=1e-11
    )


@hypothesis_settings
@given(
    st.lists(
        st.sampled_from([0, 1e-9, 0.5, 1, 1, 1 + 1e-15, 1 + 1e-12, 1 + 1e-6, 1.002, 7]),
        min_size=1,
        max_size=24,
    ),
    st.sampled_from([1e-200, 1, 1e200]),
    st.booleans(),
)
def test_eigenvectors_are_orthonormal_for_clustered_and_repeated_eigenvalues(
    spectrum, scale, rotated
):
    size = len(spectrum)
    axes = (
        np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
        if rotated
        else np.eye(size)
    )
    matrix = axes * spectrum @ axes.T
    assert_top_eigenpairs((matrix + matrix.T) * scale, 8)


def test_resolves_eigenvalues_equal_to_fourteen_digits():
    assert_top_eigenpairs(
        np.diag(np.abs(np.arange(-10.0, 11))) + np.eye(21, k=1) + np.eye(21, k=-1), 21
    )


def test_sturm_counts_match_number_of_eigenvalues_below_shift():
    samples = np.random.default_rng(1).normal(size=(30, 12))
    matrix = samples.T @ samples
    shifts = np.linspace(-1, 90, 50)
    expected = np.searchsorted(np.linalg.eigvalsh(matrix), shifts)
    assert (
        eigen.sturm_counts(eigen.tridiagonalize(matrix)[0], shifts).tolist()
        == expected.tolist()
    )


def test_covariance_is_numerically_stable_with_large_offset(table):
    deviations = np.sort(
        np.random.default_rng(2).integers(-50, 50, (700, 3)), axis=0
    ).astype(float)
    vectors_df = table(enumerate((deviations + 1e9).tolist()), VECTORS_SCHEMA)
    moments = compute_moments(vectors_df.repartitionByRange(9, "vec_id"), "embedding")
    assert moments.sums.tolist() == (deviations.sum(axis=0) + 700e9).tolist()
    assert np.allclose(moments.covariance, np.cov(deviations.T, bias=True), rtol=1e-7)


def test_pads_short_vectors_and_returns_null_for_invalid_vectors(
    spark, table, tmp_path
):
    valid_rows = [
        (1, [1.0, 2.0, 0.5]),
        (1, [1.0, 2.0, 0.5]),
        (None, [4.0]),
        (2, []),
        (3, [-1.0, 7.0, 3.0]),
    ]
    invalid_rows = [(4, None), (5, [1.0, None]), (6, [math.nan] * 9), (7, [-math.inf])]
    vectors_df = table(valid_rows + invalid_rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS vector", "2 AS whitened", "3 AS count"
    )
    fit_whitening(vectors_df).save(spark, str(tmp_path / "fit.json"))
    model = WhiteningModel.load(spark, str(tmp_path / "fit.json"))
    matrix = np.array(
        [np.pad(vector, (0, 3 - len(vector))) for _, vector in valid_rows]
    )
    assert np.allclose(
        model.variances, np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[::-1]
    )
    expected = (
        (matrix - matrix.mean(axis=0)) @ model.axes / np.sqrt(model.variances)
    ).tolist() + [None] * len(invalid_rows)
    assert_rows(
        whiten(vectors_df, model),
        [
            (*row, whitened)
            for row, whitened in zip(valid_rows + invalid_rows, expected)
        ],
    )
    assert (
        model.identity_error(vectors_df)
        < 1e-9
        < 0.1
        < model.identity_error(vectors_df.filter("vec_id != 3"))
    )


@pytest.mark.parametrize(
    ("vectors", "whitened"),
    [
        ([], []),
        ([[0.1, 0.7]] * 3, [[]] * 3),
        ([[1.0, 2.0, 5.0], [2.0, 4.0, 5.0]], [[-1.0], [1.0]]),
    ],
)
def test_drops_zero_variance_components(table, vectors, whitened):
    vectors_df = table(enumerate(vectors), VECTORS_SCHEMA)
    assert_rows(
        whiten(vectors_df, fit_whitening(vectors_df)).drop("embedding"),
        enumerate(whitened),
    )


def test_query_whitens_sample_without_shuffle(spark, sample_folder):
    rows = sorted(
        queries.read_corpus_table(spark, sample_folder, "embeddings").collect()
    )
    matrix = np.array([row.embedding for row in rows])
    variances, axes = (
        array[..., :-9:-1] for array in np.linalg.eigh(np.cov(matrix.T, bias=True))
    )
    expected = (matrix - matrix.mean(axis=0)) @ axes / np.sqrt(variances)
    result_df = queries.whitened_embeddings(spark, sample_folder)
    actual = np.array([row.whitened for row in sorted(result_df.collect())])
    assert np.allclose(
        actual, expected * np.sign((actual * expected).sum(axis=0)), rtol=0, atol=1e-9
    )
    assert "Exchange" not in executed_plan(result_df)

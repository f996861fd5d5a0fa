from __future__ import annotations

import numpy as np
import pytest

from statusflow.llm.whitening import fit_whitening, identity_error, leading_eigenpairs, minres, whiten


def _matrix(width, n, seed=1):
    rng = np.random.default_rng(seed)
    rows = rng.integers(-40, 40, (n, width)) @ np.diag(rng.integers(1, 4, width)) + 1_000_000
    return np.unique(rows, axis=0)


@pytest.mark.parametrize("width", [3, 40, 200])
def test_eigenpairs_equal_a_full_decomposition(width):
    rows = np.random.default_rng(width).standard_normal((3 * width, width)) * np.linspace(1, 3, width)
    matrix = rows.T @ rows / len(rows)
    values, vectors = leading_eigenpairs(lambda block: matrix @ block, width, min(5, width))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][: len(values)], rtol=1e-11)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 * values[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_minres_solves_indefinite_systems():
    matrix = np.diag([5.0, -3.0, 2.0, 1.0])
    right = np.array([[1.0, 0.0], [2.0, 0.0], [3.0, 0.0], [4.0, 0.0]])
    assert np.allclose(matrix @ minres(lambda b: matrix @ b, right, 4, 1e-12), right)


def test_whitened_rows_have_unit_covariance(spark):
    rows = _matrix(6, 400)
    vectors = spark.createDataFrame([(r.tolist(),) for r in rows], "x array<long>").repartition(5)
    fitted = fit_whitening(vectors, 4)
    assert fitted.n == len(rows) and fitted.sums == rows.sum(axis=0).tolist()
    values = np.linalg.eigvalsh(np.cov(rows.T, bias=True))[::-1]
    assert np.allclose(fitted.variances, values[:4], rtol=1e-10)
    assert np.isclose(fitted.total_variance, values.sum())
    assert identity_error(vectors, fitted) < 1e-10
    white = np.array([r.whitened for r in whiten(vectors, fitted, "x").collect()])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-10)


def test_odd_rows(spark):
    assert fit_whitening(spark.createDataFrame([], "x array<long>")) is None
    same = spark.createDataFrame([([7, 7],), ([7, 7],)], "x array<long>")
    flat = fit_whitening(same)
    assert flat.directions.shape == (2, 0) and identity_error(same, flat) == 0
    assert [r.whitened for r in whiten(same, flat, "x").collect()] == [[], []]
    line = spark.createDataFrame([([1, 1],), ([3, 3],)], "x array<long>")
    fitted = fit_whitening(line)  # one direction only: the rows do not vary along the other
    rows = spark.createDataFrame([("a", [3, 3], 0), ("b", None, 0), ("a", [3, 3], 0)], "id string, x array<long>, whitened int")
    got = [(r.id, r.whitened and round(abs(r.whitened[0]), 9)) for r in whiten(rows, fitted, "x").collect()]
    assert got == [("a", 1.0), ("b", None), ("a", 1.0)]

"""Whitening against numpy's eigenvectors and exact sums."""

import math

import numpy as np
import pytest

from counterwatch.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, label string"


@pytest.mark.parametrize("matrix", [
    np.diag(np.r_[np.full(10, 5.0), np.arange(20.0)]),  # one eigenvalue ten times
    np.eye(9), np.zeros((4, 4)), np.ones((1, 1)),
    np.kron(np.eye(5), np.cov(np.random.default_rng(0).normal(size=(8, 30)))),
    np.cov(np.random.default_rng(1).normal(size=(120, 400))) * 1e12,
    np.cov(np.random.default_rng(2).normal(size=(12, 4)))])  # fewer directions than components
def test_eigenvectors_equal_those_of_numpy(matrix):
    values, found = whitening.eigenvectors(matrix, 8)
    exact = np.linalg.eigvalsh(matrix)[::-1][:8]
    assert len(values) == (exact > 1e-12 * exact.max()).sum()
    assert np.allclose(values, exact[:len(values)], rtol=1e-12)
    assert np.allclose(found.T @ found, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ found, found * values, atol=1e-12 * exact.max())


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    table = rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) + 50
    rows = [(i, v.tolist(), "x") for i, v in enumerate(table)]
    odd = [(900, None, "x"), (901, [1.0, None], "x"), (902, [float("nan")] * 12, "x"), (903, [float("-inf")] * 12, "x")]
    rows += [(1000 + i, rows[0][1], None) for i in range(200)] + [(None, rows[1][1][:5], "x")]  # many copies, one short row
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()
    assert len(found) == 8 * len(rows)
    x = np.array([[math.floor(1024 * c) + 100000 for c in v + [0.0] * (12 - len(v))] for _, v, _ in rows], dtype=object)
    n, sums = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.astype(float).T, bias=True))
    at = {i: k for k, (i, _, _) in enumerate(rows)}
    white = np.zeros((n, 8))
    for r in found:
        row, c = at[r.vec_id], r.component - 1
        white[row, c] = r.whitened
        assert r.n == n and int(r.deviation) == sum((n * a - s) ** 2 for a, s in zip(x[row], sums))
        assert abs(r.explained - values[::-1][c] / values.sum()) < 1e-9 and r.identity_error < 1e-9
    assert np.allclose(white.T @ white / n, np.eye(8), atol=1e-9) and np.allclose(white.mean(0), 0, atol=1e-9)
    straight = (x.astype(float) - x.astype(float).mean(0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.allclose(np.abs(white), np.abs(straight), atol=1e-6)


def test_vectors_that_do_not_differ_have_no_components(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0], "x") for i in range(3)], SCHEMA)
    assert whitening.whiten(table).count() == whitening.whiten(table.limit(0)).count() == 0

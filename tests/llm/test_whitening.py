"""Whitened embeddings against a dense eigenvalue solver, on made-up vectors with odd rows."""

import math

import numpy as np
import pytest

from lanewatch.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x int, n int, component string"


def table(spark, vectors, **more):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], 0, 1, 2, "z")
            for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_report_equals_a_dense_solver(spark):
    rng = np.random.default_rng(1)
    vectors = [*(rng.normal(size=(300, 6)) * [5, 4, 1, 1, 0.5, 0.1] + 40)]
    odd = [None, [1.0] * 5 + [None], [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0], []]
    vectors += [vectors[0]] * 200 + odd
    rows = whitening.whitening_report(spark, table(spark, vectors)).collect()
    steps = np.floor(256 * np.array(vectors[:500]).astype(np.float32).astype(float)).astype(np.int64)
    fit = np.unique(steps, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    away = fit - sums / n
    values, directions = np.linalg.eigh(away.T @ away / n)
    assert len(rows) == 500 * 4 and {r["n"] for r in rows} == {n}
    expected = (steps - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.zeros((500, 4))
    for r in rows:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == sum((n * int(c) - int(s)) ** 2 for c, s in zip(steps[r["vec_id"]], sums))
        assert math.isclose(r["explained"], values[::-1][r["component"] - 1] / values.sum(), rel_tol=1e-10)
        assert r["identity_error"] < 1e-9
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-8)


@pytest.mark.parametrize("vectors, kinds", [
    ([], 0), ([None], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 9, 0), ([[0.0, 1.0], [0.0, 3.0]], 1), ([[]], 0),
])
def test_few_or_equal_vectors(spark, vectors, kinds):
    rows = whitening.whitening_report(spark, table(spark, vectors)).collect()
    assert len(rows) == len(vectors) * kinds
    assert all(abs(abs(r["whitened"]) - 1) < 1e-12 and abs(r["explained"] - 1) < 1e-12 for r in rows)


@pytest.mark.parametrize("values", [
    [9, 9, 9, 9, 9, 1, 1], [5, 4, 3, 2, 2, 2, 1, 0], [7, 0, 0, 0, 0], [1, 1 - 1e-7, 1 - 2e-7, 0.5, 0.4, 0.3],
    [1e9, 1, 0.5], [3.0], list(np.linspace(1, 2, 90)), [1e-9, 1e-10, 1e-11],
])
def test_strongest_directions(values):
    """Ties, gaps, clusters and missing rank: as many directions as a dense solver finds."""
    size = len(values)
    turn = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.strongest(matrix)
    expected = sorted((v for v in values if v > 1e-12 * max(values)), reverse=True)[:4]
    assert np.allclose(found, expected, rtol=1e-15 * max(values) + 1e-9)
    assert np.allclose(vectors.T @ vectors, np.eye(len(expected)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-12 * max(values)

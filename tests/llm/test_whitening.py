"""Whitening against NumPy's eigenvalue solver, with close eigenvalues and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import whitening


@pytest.mark.parametrize("values", [
    [9.0, 5.0, 1.0, 0.5, 0.1], [4.0, 4.0, 4.0, 1.0, 1.0, 0.0], [1.0 + 1e-9, 1.0, 1.0 - 1e-9, 0.3], [7.0], [3.0, 2.0],
    list(np.linspace(100, 0.01, 40)), [0.0, 0.0, 0.0]])
def test_components_of_known_matrices(values):
    d = len(values)
    basis = np.linalg.qr(np.random.default_rng(d).standard_normal((d, d)))[0]
    matrix = basis @ np.diag(values) @ basis.T
    found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 8)
    want = [v for v in sorted(values, reverse=True)[:8] if v > 1e-12]
    assert np.allclose(found, want, rtol=1e-12, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11 * max(values[0], 1))


def test_diagonal_matrix():
    found, vectors = whitening.leading_components(np.diag([1.0, 3.0, 2.0]), 2)
    assert np.allclose(found, [3, 2]) and np.allclose(np.abs(vectors), [[0, 0], [1, 0], [0, 1]])


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int")


def test_whitened_rows(spark):
    rng = np.random.default_rng(5)
    data = (rng.standard_normal((300, 6)) * [3, 2, 1, 1, 0.2, 0.1] + 7).astype(np.float32)
    odd = [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [1.0] * 5 + [float("-inf")], [1.0] * 7]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    rows.append(rows[0])
    got = whitening.whiten(table(spark, rows).repartition(5)).collect()
    x = np.floor(np.vstack([data, data[:1]]).astype(float) * 1024).astype(int) + 100000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (x - x.mean(axis=0)) @ vectors / np.sqrt(values)
    signs = {}
    assert len(got) == n * 6 and {r["vec_id"] for r in got} == set(range(300))
    for r in got:
        i, k = r["vec_id"], r["component"] - 1
        signs.setdefault(k, np.sign(r["whitened"] * want[i, k]))
        assert r["whitened"] * signs[k] == pytest.approx(want[i, k], abs=1e-8)
        assert r["deviation"] == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[i], sums)) and r["n"] == n
        assert r["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9)
    assert len({r["identity_error"] for r in got}) == 1 and got[0]["identity_error"] < 1e-9


def test_nothing_to_whiten(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [(1, None, 0)])).count() == 0
    assert whitening.whiten(table(spark, [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)])).count() == 0


def test_deviation_beyond_a_long_is_null():
    found = whitening.exact_deviation(np.array([[10**6], [10**10]]), 10**3, np.array([10**9 - 1]))
    assert found.to_pylist() == [1, None]

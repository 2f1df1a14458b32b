"""Whitened vectors against numpy's own decomposition, over vectors made up for
the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from bankmart.llm import whitening


@pytest.mark.parametrize("rank", [1, 5, 12])
def test_eigenvalues_and_components(rank):
    rng = np.random.default_rng(rank)
    x = rng.normal(size=(200, rank)) * 10.0 ** -np.arange(rank).clip(max=5) @ rng.normal(size=(rank, 12))
    a = x.T @ x
    factor = whitening.pivoted_cholesky(a)
    assert factor.shape == (12, rank) and np.allclose(factor @ factor.T, a)
    values, components = whitening.jacobi_columns(factor)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:rank], rtol=1e-4)
    assert np.allclose(components.T @ components, np.eye(rank), atol=1e-12)
    assert np.allclose(a @ components, components * values, atol=1e-10 * values[0])


def plain(vectors):
    """{key: (deviation, whitened components)} and shares of variance."""
    x = {k: np.array([math.floor(64 * c) + 1_000_000 for c in v]) for k, v in vectors}
    fitted = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1], components[:, ::-1]
    return n, {k: (sum(int(g) ** 2 for g in n * v - sums), (v - sums / n) @ components / np.sqrt(values)) for k, v in x.items()}, values / values.sum()


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(7)
    vectors = [(i, (rng.normal(size=20) * np.linspace(5, 1, 20)).tolist()) for i in range(300)]
    vectors += [(1000 + i, vectors[3][1]) for i in range(50)]
    odd = [(-1, None), (-2, []), (-3, [None] * 20), (-4, [float("nan")] * 20), (-5, [float("inf")] + [0.0] * 19), (-6, [1.0, 2.0])]
    rows = spark.createDataFrame([(k, v, 1.0) for k, v in vectors + odd], "vec_id long, embedding array<double>, x double").repartition(4)
    got = whitening.whiten(rows).collect()
    n, want, shares = plain(vectors)
    assert len(got) == 16 * len(vectors) and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    signs = {}
    for r in got:
        deviation, values = want[r.vec_id]
        value = values[r.component - 1]
        signs.setdefault(r.component, math.copysign(1, r.whitened * value) if abs(value) > 0.1 else None)
        signs[r.component] = signs[r.component] or (math.copysign(1, r.whitened * value) if abs(value) > 0.1 else None)
        assert r.deviation == deviation and abs(r.explained / shares[r.component - 1] - 1) < 1e-9
        assert abs(abs(r.whitened) - abs(value)) < 1e-8
        assert signs[r.component] is None or abs(r.whitened - signs[r.component] * value) < 1e-8


def test_little_variance_and_no_vectors(spark):
    flat = spark.createDataFrame([(1, [1.0, 1.0]), (2, [2.0, 2.0]), (None, [3.0, 3.0]), (5, [9.0])], "vec_id long, embedding array<double>")
    got = whitening.whiten(flat).collect()
    assert sorted((r.vec_id or 0, r.component, r.n) for r in got) == [(0, 1, 3), (1, 1, 3), (2, 1, 3)]
    assert whitening.whiten(flat.where("vec_id = 5")).count() == 0
    assert whitening.whiten(flat.where("false")).columns[0] == "vec_id"


def test_deviation_beyond_a_long():
    model = whitening.Whitening(2**31, np.array([0]), np.array([0]), np.ones(1), np.ones((1, 1)), 1.0)
    assert model.deviation(np.array([[1], [2]])) == [2**62, None]

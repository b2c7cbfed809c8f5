"""Whitening against numpy's own decompositions, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from chronostar.llm import whitening as W


def square(values, seed=0):
    """A matrix with the given singular values."""
    rng = np.random.default_rng(seed)
    a, b = (np.linalg.qr(rng.normal(size=(len(values), len(values))))[0] for _ in range(2))
    return (a * values) @ b


WILKINSON = np.diag(np.abs(np.arange(21) - 10.0) + 12) + np.eye(21, k=1) + np.eye(21, k=-1)


@pytest.mark.parametrize(
    "matrix",
    [
        np.random.default_rng(1).normal(size=(64, 64)),
        np.random.default_rng(2).normal(size=(40, 40)) * np.logspace(0, -6, 40),
        square(np.repeat([5.0, 3.0, 1.0, 0.0], 10)),
        square(1 + 1e-9 * np.arange(30)),
        np.linalg.cholesky(WILKINSON).T,
        np.eye(9),
        np.zeros((4, 4)),
        np.ones((1, 1)),
    ],
)
def test_directions_equal_singular_vectors(matrix):
    factor = np.linalg.qr(matrix, mode="r")
    squares, directions, total = W.principal_directions(factor, 25)
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    rank = int((want > want[0] * 1e-24).sum()) if want[0] else 0
    assert len(squares) == min(25, rank)
    assert np.allclose(squares, want[: len(squares)], rtol=1e-11, atol=0) and np.isclose(total, want.sum())
    assert np.abs(directions.T @ directions - np.eye(len(squares))).max(initial=0) < 1e-10
    assert np.abs(factor.T @ (factor @ directions) - directions * squares).max(initial=0) <= 1e-11 * want[0]


def plain(rows, components):
    x = np.array([np.floor(np.array(v, float) * 1024) + 100_000 for _, v in rows])
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:components]
    whole = x.astype(int).astype(object)
    return (x - x.mean(axis=0)) @ directions[:, order] / np.sqrt(values[order]), values[order] / values.sum(), ((len(x) * whole - whole.sum(axis=0)) ** 2).sum(axis=1)


def test_whitened_equals_eigenvectors_of_the_covariance(spark, monkeypatch):
    monkeypatch.setattr(W, "FACTORS", 2)
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=6) * [5, 4, 3, 2, 1, 0.5]).tolist()) for i in range(400)] + [(7, [1.0] * 6), (None, [0.0] * 6), (8, [2.0**29] + [0.0] * 5)]
    odd = [(900, None), (901, []), (902, [None] * 6), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [1.0] * 5), (906, [1e300] * 6)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows[:-1] + odd], "vec_id long, embedding array<double>, n int").repartition(7)
    found = W.whitened(vectors, 4).collect()
    want, shares, deviations = plain(rows[:-1], 4)
    assert len(found) == 4 * len(want) and {r.component for r in found} == {1, 2, 3, 4}
    assert max(r.identity_error for r in found) < 1e-10 and {r.n for r in found} == {len(want)}
    by_id = {}
    for r in found:
        by_id.setdefault(r.vec_id, []).append(r)
    signs = {r.component: np.sign(r.whitened * want[0][r.component - 1]) for r in by_id[0]}
    for (i, _), values, deviation in zip(rows[:400], want, deviations):
        for r in by_id[i]:
            if i != 7:
                assert abs(r.whitened * signs[r.component] - values[r.component - 1]) < 1e-9 and r.deviation == deviation
                assert abs(r.explained - shares[r.component - 1]) < 1e-12
    assert len(by_id[7]) == 8 and len(by_id[None]) == 4
    far = W.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 1).where("vec_id = 8").first()
    exact = plain(rows, 1)[2][-1]
    assert far.deviation == (exact if exact < 2**63 else None)


def test_nothing_to_whiten(spark):
    kind = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        found = W.whitened(spark.createDataFrame(rows, kind))
        assert found.columns[:2] == ["vec_id", "component"] and found.count() == 0

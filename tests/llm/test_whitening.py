"""Whitened embeddings, against a full eigendecomposition of the covariance."""

import random

import numpy as np
import pytest

from plantel.llm.whitening import bidiagonalise, whiten

SCHEMA = "vec_id long, embedding array<double>, n string"


def grid(vector):
    return tuple(int(np.floor(64 * c)) + 1_000_000 for c in vector)


@pytest.mark.parametrize("count, length", [(400, 12), (8, 12)])
def test_equals_eigendecomposition(spark, count, length):
    rng = np.random.default_rng(count)
    vectors = (rng.standard_normal((count, length)) @ rng.standard_normal((length, length))).tolist()
    vectors += vectors[: count // 2] * 3
    odd = [None, [None] * length, [float("nan")] + [0.0] * (length - 1), [float("inf")] * length, [1e300] * length, [], [1.0]]
    rows = [(i, vector, "x") for i, vector in enumerate(vectors + odd)] + [(0, vectors[0], "x")]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), 5).collect()

    points = np.array(sorted(set(map(grid, vectors))))
    n, centre = len(points), points.mean(axis=0)
    values, axes = np.linalg.eigh((points - centre).T @ (points - centre) / n)
    values, axes = values[::-1], axes[:, ::-1]
    sums = points.sum(axis=0)
    assert len(got) == (len(vectors) + 1) * 5
    signs = {}
    for r in got:
        x, at = np.array(grid(vectors[r.vec_id])), r.component - 1
        expected = (x - centre) @ axes[:, at] / values[at] ** 0.5
        sign = signs.setdefault(at, 1 if expected * r.whitened > 0 else -1)
        assert r.whitened == pytest.approx(sign * expected, abs=1e-9)
        assert (r.n, r.deviation) == (n, sum(int(n * a - s) ** 2 for a, s in zip(x, sums)))
        assert r.explained == pytest.approx(values[at] / values.sum()) and r.identity_error < 1e-9


def test_repeated_deviations_are_all_found():
    corners = np.vstack([np.eye(6), -np.eye(6)])
    _, b = bidiagonalise(lambda w: np.append(corners.T @ (corners @ w), (corners @ w) @ (corners @ w)), 6)
    assert np.linalg.svd(b)[1] == pytest.approx([2**0.5] * 6)


def test_tables_without_variation(spark):
    for rows in ([], [(1, None, "x")], [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA), 4).collect() == []


def test_deviation_beyond_the_range_is_null(spark):
    rows = [(1, [1e9, 0.0], "x"), (2, [-1e9, 1.0], "x"), (3, [random.Random(1).random(), 0.5], "x")]
    assert {r.deviation for r in whiten(spark.createDataFrame(rows, SCHEMA), 1).collect() if r.vec_id < 3} == {None}

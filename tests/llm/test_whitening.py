"""Whitening against numpy's own decompositions of small made-up vectors."""

import numpy as np
import pytest

from streamledger.llm.whitening import bidiagonalize, fit_whitening, usable, whiten


def table(spark, x, kind="double"):
    return spark.createDataFrame([(i, [v.item() for v in row]) for i, row in enumerate(x)], f"vec_id long, embedding array<{kind}>").repartition(3)


def correlated(rows, size, seed):
    r = np.random.default_rng(seed)
    return r.standard_normal((rows, size)) @ r.standard_normal((size, size))


def test_largest_singular_triplets():
    x = correlated(200, 12, 1)
    values, vectors = bidiagonalize(lambda a: x.T @ (x @ a), 12, 5)
    _, exact, right = np.linalg.svd(x)
    assert np.allclose(values, exact[:5], rtol=1e-12)
    assert np.allclose(np.abs((vectors * right[:5]).sum(axis=1)), 1, atol=1e-10)


@pytest.mark.parametrize("values", [[5, 5, 5, 3, 2, 1, 1, 1], [4, 4, 0, 0, 0, 0, 0, 0], [3] * 8, [9, 9] + [1e-3] * 38])
def test_equal_singular_values_are_all_found(values):
    r = np.random.default_rng(2)
    turn = np.linalg.qr(r.standard_normal((len(values), len(values))))[0]
    gram = turn @ np.diag(np.square(np.array(values, float))) @ turn.T
    found, vectors = bidiagonalize(lambda a: gram @ a, len(values), 4)
    assert np.allclose(found, values[:4], atol=1e-7)
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-10)


def test_few_steps_are_enough_when_few_directions_matter():
    passes = []
    spectrum = np.array([100.0, 50, 20] + [1e-6] * 200) ** 2
    bidiagonalize(lambda a: passes.append(1) or spectrum * a, len(spectrum), 3)
    assert len(passes) < 40


def test_whitened_vectors_have_no_correlation(spark):
    x = np.floor(64 * correlated(300, 9, 3)).astype(np.int64) + 1_000_000
    x = np.vstack([x, np.repeat(x[:1], 150, axis=0)])  # copies count once in the fit
    vectors = table(spark, x, "long")
    by = fit_whitening(vectors, components=4)
    distinct = np.unique(x, axis=0)
    assert by.rows == len(distinct) and by.sums.tolist() == distinct.sum(axis=0).tolist()
    eigen = np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[::-1]
    assert np.allclose(by.deviations**2, eigen[:4], rtol=1e-9) and np.allclose(by.explained, eigen[:4] / eigen.sum(), rtol=1e-9)
    assert by.identity_error < 1e-9
    white = {r.vec_id: r.whitened for r in whiten(vectors, by).collect()}
    assert len(white) == len(x) and white[0] == white[300]
    one_each = np.array([white[i] for i in np.unique(x, axis=0, return_index=True)[1].tolist()])
    assert np.allclose(np.cov(one_each.T, bias=True), np.eye(4), atol=1e-9)


def test_odd_rows(spark):
    rows = [(1, [1.0, 2.0], "a"), (1, [1.0, 2.0], "a"), (None, [3.0, 5.0], "b"), (3, None, "c"), (4, [None, 1.0], "c"), (5, [float("nan"), 1.0], "c"), (6, [1.0], None), (7, [float("inf"), 1.0], None), (8, [], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    by = fit_whitening(vectors)
    assert (by.rows, by.sums.tolist(), len(by.deviations)) == (2, [4.0, 7.0], 1)
    found = whiten(vectors, by)
    assert found.columns == ["vec_id", "embedding", "whitened"]
    assert sorted((r.vec_id or 0, round(abs(r.whitened[0]), 9)) for r in found.collect()) == [(0, 1.0), (1, 1.0), (1, 1.0)]
    assert usable(vectors).count() == 5
    for none in (vectors.limit(0), vectors.where("vec_id = 1"), vectors.where("vec_id = 3")):
        by = fit_whitening(none)
        assert len(by.deviations) == 0 and all(r.whitened == [] for r in whiten(none, by).collect())

"""Whitening against numpy, on vectors that the tests make up."""

from fractions import Fraction

import numpy as np
import pytest

from railpulse.llm.whitening import polarised_covariance, squared_sums, whiten


def table(spark, vectors, vec_id=None):
    rows = [(i if vec_id is None else vec_id, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int")


def test_covariance_is_exact():
    x = np.random.default_rng(1).integers(-(10**6), 10**6, (50, 4)) + 10**9
    sums = x.sum(axis=0).astype(object)
    found = polarised_covariance(squared_sums(x - 10**9).astype(object), sums - 50 * 10**9, 50)
    for a in range(4):
        for b in range(4):
            want = sum((Fraction(int(p)) - Fraction(int(sums[a]), 50)) * (Fraction(int(q)) - Fraction(int(sums[b]), 50)) for p, q in zip(x[:, a], x[:, b])) / 50
            assert found[a, b] == float(want)


def test_squares_beyond_64_bits():
    assert squared_sums(np.array([[2**40, 2**40]])).tolist() == [2**80, 2**80, 2**82]


def test_whitened_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 5)) @ np.random.default_rng(3).normal(size=(5, 5))
    vectors = [*vectors, *[vectors[0]] * 150, None, [1, None, 2, 3, 4], [1, float("nan"), 2, 3, 4], [1, float("inf"), 2, 3, 4], [1.0, 2.0]]
    rows = whiten(table(spark, vectors), components=3, origin=1_000_000).collect()
    x = np.floor(64 * np.array(vectors[:450]).astype(np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert {r.vec_id for r in rows} == set(range(450)) and len(rows) == 3 * 450 and {r.n for r in rows} == {n}
    for component in (1, 2, 3):
        want = (x - sums / n) @ directions[:, -component] / np.sqrt(values[-component])
        found = sorted((r for r in rows if r.component == component), key=lambda r: r.vec_id)
        whitened = np.array([r.whitened for r in found])
        assert np.allclose(whitened * np.sign(whitened[0] * want[0]), want, atol=1e-9)
        assert [r.deviation for r in found] == ((n * x - sums) ** 2).sum(axis=1).tolist()
        assert found[0].explained == pytest.approx(values[-component] / values.sum()) and found[0].identity_error < 1e-9


def test_vectors_without_spread(spark):
    assert whiten(table(spark, [[1, 2], [1, 2], None])).count() == whiten(table(spark, [[None]])).count() == whiten(table(spark, [[], []])).count() == 0
    flat = whiten(table(spark, [[1, 2], [3, 2], [1, 2]], vec_id=7)).collect()
    assert [(r.component, r.explained, abs(r.whitened)) for r in flat] == [(1, 1.0, 1.0)] * 3


def test_very_large_entries(spark):
    found = whiten(table(spark, [[3e38, 0], [-3e38, 1], [0, 5]])).collect()
    assert [r.component for r in found] == [1, 1, 1] and all(np.isfinite(r.whitened) for r in found)
    assert [r.deviation is None for r in sorted(found)] == [True, True, False]

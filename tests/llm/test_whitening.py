"""Whitened embeddings against a dense decomposition of the covariance."""

import math

import numpy as np
import pytest

from fraudlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def rows_of(vectors):
    return [(i, v if v is None else [None if x is None else float(x) for x in v], "clash") for i, v in enumerate(vectors)]


def test_equals_dense_decomposition(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ np.diag([3, 2, 1, 0.5, 0.2, 0]) @ rng.normal(size=(6, 6))).tolist()
    vectors += vectors[:40] + [None, [1, 2, None, 4, 5, 6], [1, 2, math.nan, 4, 5, 6], [1, 2, math.inf, 4, 5, 6]]
    found = whitening.whiten(spark.createDataFrame(rows_of(vectors), SCHEMA)).collect()
    assert {r.vec_id for r in found} == set(range(340)) and len(found) == 340 * 4

    x = np.floor(256 * np.array(vectors[:340], np.float32).astype(float)).astype(int)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    variances, components = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (x - sums / n) @ components[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    signs = {}
    for r in sorted(found, key=lambda r: (r.component, r.vec_id)):
        want = expected[r.vec_id, r.component - 1]
        sign = signs.setdefault(r.component, np.sign(want * r.whitened))
        assert r.whitened == pytest.approx(sign * want, abs=1e-9)
        assert r.explained == pytest.approx(variances[::-1][r.component - 1] / variances.sum(), rel=1e-9)
        assert (r.n, r.deviation) == (n, int(((n * x[r.vec_id] - sums) ** 2).sum()))
        assert r.identity_error < 1e-9


def test_nearly_equal_dimensions_keep_their_precision(spark):
    """The second component is a million times shorter than the first, which sums of squares alone would blur."""
    rng = np.random.default_rng(6)
    long, short = rng.integers(-4000, 4000, 500), rng.integers(-1, 2, 500) / 256
    found = whitening.whiten(spark.createDataFrame(rows_of(np.stack([long, long + short], 1).tolist()), SCHEMA))
    assert {r.component for r in found.select("component").distinct().collect()} == {1, 2}
    assert found.first().identity_error < 1e-6


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2], [1, 2]], [[]]])
def test_without_variance_nothing_is_left(spark, vectors):
    assert whitening.whiten(spark.createDataFrame(rows_of(vectors), SCHEMA)).count() == 0


def test_large_deviations(spark):
    found = whitening.whiten(spark.createDataFrame(rows_of([[1e9], [2e9], [-3e9], [4.0]]), SCHEMA)).collect()
    assert [r.deviation for r in found] == [None, None, None, 3072**2]

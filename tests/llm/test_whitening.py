"""Whitening against numpy's eigenvectors of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from fieldsales.llm.whitening import principal_components, whiten

SCHEMA = "vec_id bigint, embedding array<bigint>, whitened string, n string"


@pytest.mark.parametrize(("length", "directions"), [(1, 1), (2, 2), (9, 9), (12, 5), (33, 32)])
def test_components_equal_those_of_numpy(length, directions):
    chance = np.random.default_rng(length)
    rows = chance.standard_normal((500, directions)) @ chance.standard_normal((directions, length))
    covariance = np.cov(rows.T, bias=True).reshape(length, length)
    variances, components = principal_components(covariance)
    want, vectors = np.linalg.eigh(covariance)
    assert variances == pytest.approx(want[::-1][:directions])
    assert np.abs((components * vectors[:, ::-1][:, :directions]).sum(axis=0)) == pytest.approx(1)


def test_vectors_far_from_zero(spark, workspace):
    """Repeated vectors count once, and a large common offset costs no accuracy."""
    chance = np.random.default_rng(1)
    x = np.floor(chance.standard_normal((300, 6)) @ chance.standard_normal((6, 6)) * 20).astype(np.int64) + 10**9
    x[200:] = x[0]
    frame = spark.createDataFrame([(i, row.tolist(), "mine", "mine") for i, row in enumerate(x)], SCHEMA)
    found = sorted(whiten(frame, workspace, 4).collect())
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    assert [row.vec_id for row in found] == list(range(300)) and {row.n for row in found} == {n}
    assert [int(row.deviation) for row in found] == [sum((n * int(a) - int(b)) ** 2 for a, b in zip(row, sums)) for row in x]
    centred = fit - fit.mean(axis=0)
    variances, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = (x - fit.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert np.abs([row.whitened for row in found]) == pytest.approx(np.abs(want), abs=1e-6)
    assert found[0].explained == pytest.approx(variances[::-1][:4] / variances.sum()) and found[0].identity_error < 1e-9


def test_odd_vectors(spark, workspace):
    vectors = [None, [], [1, None], [1, 2, 3], [1, 2], [3, 1], [3, 1], [5, 9]]
    rows = spark.createDataFrame([(i, v, "", "") for i, v in enumerate(vectors)], SCHEMA)
    found = {row.vec_id: row for row in whiten(rows, workspace).collect()}
    assert set(found) == {4, 5, 6, 7} and found[5].whitened == found[6].whitened and len(found[7].whitened) == 2
    same = whiten(rows.where("vec_id in (5, 6)"), workspace).collect()
    assert [(row.n, row.deviation, row.whitened, row.identity_error) for row in same] == [(1, 0, [], 0.0)] * 2
    assert whiten(rows.limit(0), workspace).count() == 0

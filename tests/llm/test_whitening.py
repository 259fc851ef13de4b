"""Whitening against a full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from sluice.llm.whitening import principal_components, whiten

SCHEMA = "vec_id long, vector array<long>, extra string"


def test_components_of_a_graded_matrix():
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(21, 21)))[0]
    values = 10.0 ** -np.arange(21.0)[:12]
    found, directions = principal_components((basis[:, :12] * values) @ basis[:, :12].T)
    assert np.allclose(found[:10], values[:10], rtol=1e-5)
    assert np.allclose(np.abs((directions[:8] * basis.T[:8]).sum(1)), 1)
    assert np.allclose(directions[:8] @ directions[:8].T, np.eye(8), atol=1e-14)


@pytest.mark.parametrize("scale", [1, 2 ** 30])
def test_whitened_vectors(spark, scale):
    rng = np.random.default_rng(2)
    rows = np.floor(rng.normal(size=(700, 9)) @ rng.normal(size=(9, 9)) * 500).astype(np.int64) * scale + 100_000
    rows[300:600] = rows[300]
    odd = [(900, None, None), (901, [], None), (902, [None] * 9, None)]
    df = spark.createDataFrame([(i, r.tolist(), "x") for i, r in enumerate(rows)] + odd, SCHEMA).repartition(60)
    found = whiten(df, components=4).orderBy("vec_id").toPandas()
    assert found.vec_id.tolist() == list(range(700)) and set(found.n) == {700}
    away = 700 * rows.astype(object) - rows.astype(object).sum(0)
    assert [int(d) for d in found.deviation] == (away * away).sum(1).tolist()
    centred = rows - rows.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 700)
    white = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    own = np.stack(found.whitened)
    assert np.allclose(own * np.sign(own[0]), white * np.sign(white[0]), atol=1e-8)
    assert np.allclose(found.explained[0], values[::-1][:4] / values.sum()) and found.identity_error.max() < 1e-10


def test_vectors_without_variance(spark):
    flat = whiten(spark.createDataFrame([(1, [3, 4], ""), (1, [3, 4], ""), (None, [3, 4], "")], SCHEMA)).collect()
    assert [(r.n, int(r.deviation), r.whitened) for r in flat] == [(3, 0, [])] * 3
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    # lengths are whitened apart, and a line has one component
    mixed = whiten(spark.createDataFrame([(1, [0, 0], ""), (2, [2, 2], ""), (3, [7], "")], SCHEMA)).orderBy("vec_id").collect()
    assert [(r.n, np.round(np.abs(r.whitened), 12).tolist()) for r in mixed] == [(2, [1.0]), (2, [1.0]), (1, [])]

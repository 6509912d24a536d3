"""Whitening of small tables of vectors against the eigenvectors of their covariance."""

from __future__ import annotations

import numpy as np
import pytest

from regioncast.llm.whitening import fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, embedding array<double>, label int, whitened string, place long"


def table(spark, rows, schema=SCHEMA):
    return spark.createDataFrame([(i, r, None, None, None) for i, r in enumerate(rows)], schema)


@pytest.mark.parametrize("offset", [0.0, 1e6])
def test_components_are_the_eigenvectors(spark, offset):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 50) + offset
    x[7] = x[3]
    for schema in (SCHEMA, SCHEMA.replace("double", "bigint")):
        kind = float if schema == SCHEMA else int
        vectors = table(spark, [[kind(v) for v in row] for row in x], schema)
        model = fit_whitening(vectors)
        values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
        assert model.count == 400 and (model.sums == x.sum(axis=0)).all()
        assert np.allclose(model.variances, values[::-1], rtol=1e-9) and model.total == pytest.approx(values.sum())
        assert np.allclose(np.abs((model.components * axes[:, ::-1]).sum(axis=0)), 1, atol=1e-12)
        found = whiten(vectors, model)
        places = np.array([r.whitened for r in found.orderBy("vec_id").collect()])
        expected = (x - x.mean(axis=0)) @ model.components / np.sqrt(values[::-1])
        assert np.allclose(places, expected, atol=1e-8) and identity_error(found) < 1e-9


def test_directions_without_spread_have_no_component(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(50, 3))
    x = np.column_stack([x, x[:, 0] + x[:, 1], np.full(50, 4.0)])
    vectors = table(spark, x.tolist())
    model = fit_whitening(vectors)
    assert model.components.shape == (5, 3) and identity_error(whiten(vectors, model)) < 1e-8
    assert [len(r.whitened) for r in whiten(vectors, model, 2).collect()] == [2] * 50


def test_odd_vectors_are_left_out(spark):
    rows = [[1.0, 2.0], None, [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0], [], [1.0], [3.0, -1.0], [1.0, 2.0]]
    vectors = table(spark, rows)
    model = fit_whitening(vectors)
    assert model.count == 3 and model.sums.tolist() == [5.0, 3.0] and len(model.variances) == 1
    assert sorted(r.vec_id for r in whiten(vectors, model).collect()) == [0, 7, 8]


@pytest.mark.parametrize("rows", [[], [None], [[2.0, 3.0]]])
def test_nothing_to_whiten(spark, rows):
    vectors = table(spark, rows)
    model = fit_whitening(vectors)
    assert len(model.variances) == 0 and identity_error(whiten(vectors, model)) == 0

"""Whitening against the eigenvectors of the full covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from termsight.llm.whitening import fit_whitening, whiten


@pytest.mark.parametrize("away", [0.0, 1e6])
def test_whitened_vectors_match_the_full_covariance(spark, away):
    draw = np.random.default_rng(3)
    x = draw.standard_normal((900, 40)) * np.linspace(3, 1, 40) + away
    rows = [(i, v, "kept") for i, v in enumerate(x.tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    model = fit_whitening(vectors, components=8)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    wanted = centred @ axes[:, :-9:-1] / np.sqrt(values[:-9:-1])
    got = np.array([r.whitened for r in whiten(vectors, model).orderBy("vec_id").collect()])
    assert np.abs(got * np.sign((got * wanted).sum(axis=0)) - wanted).max() < 1e-7
    assert model.identity_error < 1e-9 and np.allclose(model.total_variance, values.sum())


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    good = [(i, [float(i % 3), float(i % 3), 1.0]) for i in range(9)]
    odd = [(20, None), (21, [1.0, None, 2.0]), (22, [float("nan"), 1.0, 1.0]), (23, [float("inf"), 0.0, 0.0]), (24, [1.0]), (25, [])]
    vectors = spark.createDataFrame(good + odd + good[:1], schema)
    model = fit_whitening(vectors)
    assert (model.n, model.axes.shape) == (10, (3, 1))  # the vectors span one dimension
    found = {r.vec_id: r.whitened for r in whiten(vectors, model).collect()}
    assert all(found[i] is None for i, _ in odd) and all(len(found[i]) == 1 for i, _ in good)
    for same in (vectors.limit(0), spark.createDataFrame([(1, [2.0, 2.0])] * 3, schema)):
        assert [r.whitened for r in whiten(same, fit_whitening(same)).collect()] == [[]] * same.count()

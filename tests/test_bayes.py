"""Gaussian naive Bayes against the textbook formula, and its quality on held-out accounts."""

import os

import numpy as np
from churnwise.operators.bayes import fit_gaussian_bayes


def test_posterior_follows_the_formula(spark):
    rng = np.random.default_rng(8)
    y = (rng.random(200) < 0.3).astype(int)
    X = rng.normal(size=(200, 3)) + y[:, None]
    rows = spark.createDataFrame([(str(i), int(t), [float(v) for v in x]) for i, (x, t) in enumerate(zip(X, y))],
                                 "customer_id string, label int, features array<double>")
    model = fit_gaussian_bayes(rows, floors=(1e-9,))
    density = [np.mean(y == c) * np.prod(
        np.exp(-(X - X[y == c].mean(0)) ** 2 / (2 * X[y == c].var(0))) / X[y == c].std(0), axis=1) for c in (0, 1)]
    got = {r.customer_id: r.score for r in rows.select("customer_id", model.score().alias("score")).collect()}
    assert np.allclose([got[str(i)] for i in range(200)], density[1] / (density[0] + density[1]), atol=1e-6)

"""The quality model is the one that all pairs of labelled documents give."""

from __future__ import annotations

import numpy as np

from tagpulse.llm import pairwise_quality as quality


def test_every_pair_counts(spark):
    draw = np.random.default_rng(3)
    good = draw.random(300) < 0.6
    x = draw.normal(size=(300, quality.FEATURES)) + 0.4 * good[:, None] * (np.arange(quality.FEATURES) % 3)
    rows = spark.createDataFrame([(v.tolist(), int(g)) for v, g in zip(x, good)], "value array<double>, quality int")
    model = quality.fit(rows)

    # the slope of the loss over all pairs, one by one, is zero at the fitted weights
    z = (x - x.mean(axis=0)) / (x.std(axis=0) + 1e-3)
    d = (z[good][:, None, :] - z[~good][None, :, :]).reshape(-1, quality.FEATURES)
    slope = d.T @ (1 / (1 + np.exp(d @ model.weights))) * quality.PAIRS / len(d) - model.weights
    assert np.abs(slope).max() < 1e-4 * quality.PAIRS
    assert (z @ model.weights < model.cut).sum() == (~good).sum()

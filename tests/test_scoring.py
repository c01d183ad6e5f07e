"""Classifier features against NumPy, and scoring with a supplied function."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from minequake.operators import scoring


def test_trace_stats_match_numpy(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=500) + 3.0
    x[17] = np.nan
    rows = [("e", "s", dt.datetime(2026, 3, 2), 1000.0, 2.0, [float(v) for v in x])]
    df = spark.createDataFrame(rows, "event_id string, sensor string, start_time timestamp, sample_rate double, "
                                     "calib double, samples array<double>")
    r = scoring._trace_stats(df).first()
    v = x[~np.isnan(x)]
    c = v - v.mean()
    assert r.energy == pytest.approx(np.mean(c * c) * 4.0, rel=1e-9)
    assert r.peak == pytest.approx(np.abs(c).max() * 2.0, rel=1e-9)
    d = np.diff(v)
    assert r.zcr == pytest.approx(np.sum(d[:-1] * d[1:] < 0) * 1000.0 / len(v))


def test_score_with_function_and_top_class(spark):
    feats = spark.createDataFrame([("a", *([1.0] * len(scoring.FEATURES))), ("b", *([0.0] * len(scoring.FEATURES)))],
                                  ["event_id", *scoring.FEATURES])

    def predict(pdf):
        m = pdf["magnitude"].to_numpy()
        return np.stack([m * 0.8 + 0.1, 1 - (m * 0.8 + 0.1)], axis=1)

    out = {r.event_id: r for r in scoring.with_top_class(
        scoring.score_with_function(feats, predict, ["seismic event", "blast"])).collect()}
    assert out["a"].top_class == "seismic event" and out["a"].top_score == pytest.approx(0.9)
    assert out["b"].top_class == "blast" and out["b"].class_scores["blast"] == pytest.approx(0.9)

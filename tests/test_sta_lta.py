"""Block-vectorized STA/LTA against the sample-by-sample recursion."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from minequake.operators import traces as tr


def _loop(x, ns, nl):
    s = lt = 0.0
    out = np.zeros(len(x))
    for j in range(1, len(x)):
        e = x[j] * x[j]
        s += (e - s) / ns
        lt += (e - lt) / nl
        out[j] = s / lt if lt != 0 else 0.0
    out[:min(nl, len(x))] = 0.0
    return out


def test_block_recursion_matches_the_loop():
    rng = np.random.default_rng(1)
    traces = [rng.normal(size=n) * rng.uniform(0.1, 100) for n in (1, 5, 300, 1000, 2613)]
    traces[3][400:420] *= 50.0
    traces.append(np.zeros(50))
    ns = np.array([30, 30, 30, 60, 7, 30])
    nl = np.array([300, 300, 300, 600, 70, 300])
    got = tr._sta_lta_batch(pd.Series(traces), ns, nl)
    for x, g, a, b in zip(traces, got, ns, nl):
        want = _loop(x, int(a), int(b))
        assert g == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_nan_traces_give_none():
    out = tr._sta_lta_batch(pd.Series([np.array([1.0, np.nan, 2.0]), None]), np.array([1, 1]), np.array([2, 2]))
    assert out == [None, None]


def test_one_long_trace_does_not_pad_the_others():
    traces = pd.Series([np.ones(600)] * 2000 + [np.ones(100_000)])
    tracemalloc.start()
    out = tr._sta_lta_batch(traces, np.full(2001, 30), np.full(2001, 300))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(r) for r in out] == [600] * 2000 + [100_000]
    assert peak < 64e6


def test_intervals_in_one_step_equal_those_of_the_ratio(spark):
    rng = np.random.default_rng(3)
    quiet = rng.normal(size=(5, 3000))
    quiet[:4, 1500:1600] *= 40.0
    quiet[3, 7] = np.nan
    start = dt.datetime(2026, 3, 2)
    rows = [(i, start, 6000.0, x.tolist()) for i, x in enumerate(quiet)] + [(5, start, 6000.0, None), (6, start, 6000.0, [])]
    traces = spark.createDataFrame(rows, "id int, start_time timestamp, sample_rate double, samples array<double>")
    ratio = traces.withColumn("ratio", tr.sta_lta(F.col("samples"), F.col("sample_rate")))
    want = tr.trigger_intervals(ratio).select("id", "n", "on_time", "off_time")
    got = tr.sta_lta_intervals(traces, F.col("samples")).select("id", "n", "on_time", "off_time")
    assert sorted(got.collect()) == sorted(want.collect()) and {r["id"] for r in got.collect()} >= {0, 1, 2}
    assert got._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1

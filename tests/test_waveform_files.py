"""miniSEED records: encode/decode and a file round trip through Spark."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest

from pyspark.sql import functions as F

from minequake.sources import waveform_files as wf


def test_record_round_trip():
    x = np.linspace(-3, 3, 50)
    rec = wf.encode_record(7, "47", "00", "Z", "MM", dt.datetime(2026, 3, 2, 23, 59, 58, 123456), 6000.0, x)
    assert len(rec) == wf.RECORD_LENGTH
    d = wf.decode_record(rec)
    assert (d["station"], d["location"], d["channel"], d["network"]) == ("47", "00", "Z", "MM")
    assert d["start_time"].to_pydatetime() == dt.datetime(2026, 3, 2, 23, 59, 58, 123400)
    assert d["sample_rate"] == 6000.0 and d["n_samples"] == 50 and d["encoding"] == 4
    assert d["samples"] == pytest.approx(x.astype(np.float32).astype(float).tolist())


def test_rate_factors_round_trip():
    for rate in (3000.0, 6000.0, 250.0, 0.5, 123.45):
        assert wf.rate_from_factors(*wf.rate_factors(rate)) == pytest.approx(rate)


def test_files_round_trip(spark, scratch):
    # Made-up traces: a NaN, one shorter than a record, one of exactly one
    # record, an empty one (written as nothing) and two events.
    t0 = dt.datetime(2026, 3, 2, 1, 0, 0, 300)
    rng = np.random.default_rng(2)
    rows = [("e1", "MM", "12", "", "X", t0, 3000.0, [float(v) for v in rng.normal(size=300)]),
            ("e1", "MM", "12", "", "Y", t0, 3000.0, [1.5, float("nan"), -2.25]),
            ("e1", "MM", "47", "00", "Z", t0, 6000.0, [float(v) for v in range(112)]),
            ("e1", "MM", "48", "", "Z", t0, 6000.0, []),
            ("e2", "MM", "12", "", "X", t0, 3000.0, [0.125] * 5)]
    traces = spark.createDataFrame(rows, "event_id string, network string, sensor string, location string, "
                                         "channel string, start_time timestamp, sample_rate double, "
                                         "samples array<double>")
    out = os.path.join(scratch, "files")
    manifest = {r.event_id: r for r in wf.write_waveform_files(traces, out).collect()}
    assert set(manifest) == {"e1", "e2"}
    assert manifest["e1"].n_records == 3 + 1 + 1 and manifest["e1"].n_traces == 3
    with open(manifest["e2"].path, "ab") as fh:
        fh.write(b"short tail")
    recs = wf.read_waveform_files(spark, out)
    got = {}
    for r in recs.orderBy("file", "record_index").collect():
        key = (os.path.basename(r.file), r.station, r.channel)
        got.setdefault(key, {"start": r.start_time, "samples": []})["samples"].extend(r.samples)
    assert set(got) == {("e1.mseed", "12", "X"), ("e1.mseed", "12", "Y"), ("e1.mseed", "47", "Z"),
                        ("e2.mseed", "12", "X")}
    for event, _, sensor, _, channel, start, _, samples in rows:
        if not samples:
            continue
        g = got[(f"{event}.mseed", sensor, channel)]
        assert g["start"] == start
        want = np.asarray(samples, dtype=np.float32).astype(float)
        assert len(g["samples"]) == len(want)
        for a, b in zip(g["samples"], want):
            assert (math.isnan(a) and math.isnan(b)) or a == b
    blocks = wf.regroup_records(recs).collect()
    assert sum(b.n_records for b in blocks) == recs.count()
    assert all(len(b.block) == wf.RECORD_LENGTH * b.n_records for b in blocks)


def test_records_do_not_carry_the_whole_trace(spark):
    trace = spark.range(1).select(
        *(F.lit(v).alias(c) for c, v in {"event_id": "e", "network": "MM", "sensor": "12", "location": "", "channel": "X", "sample_rate": 3000.0}.items()),
        F.timestamp_seconds(F.lit(1)).alias("start_time"), F.array_repeat(F.lit(1.5), 1000).alias("samples"))
    node = wf.to_records(trace, ["event_id"])._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "ArrowEvalPython":
        node = node.children().apply(0)
    columns = node.children().apply(0).output().mkString(",")
    assert "_piece#" in columns and "samples#" not in columns

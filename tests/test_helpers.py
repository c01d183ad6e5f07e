"""Small helpers: request text, ray bases, messages, packed samples, stages and per-key runs."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from minequake.functions.geometry import ray_basis
from minequake.functions.text import parse_request
from minequake.plans.pipeline import apply_per_key, run_stages
from minequake.sources import messages


def test_parse_request(spark):
    now = dt.datetime(2026, 3, 9, 12, 0, 0)
    df = spark.createDataFrame([("2026-03-02 10:00:00, 2026-03-02 10:05:00, 47",), ("2026-03-02 10:00:00, , 12",),
                                ("2026-03-02 10:00:00,,",), ("garbage",)], "t string")
    rows = df.select(parse_request(F.col("t"), F.lit(now)).alias("r")).collect()
    assert rows[0].r.start == dt.datetime(2026, 3, 2, 10) and rows[0].r.end == dt.datetime(2026, 3, 2, 10, 5)
    assert rows[0].r.sensor == "47"
    assert rows[1].r.end == now and rows[1].r.sensor == "12"
    assert rows[2].r.sensor is None and rows[2].r.end == now
    assert rows[3].r.start is None


def test_ray_basis_is_orthonormal(spark):
    pts = [(0.0, 0.0, 0.0, 3.0, 4.0, 12.0), (1.0, 1.0, 1.0, 1.0, 1.0, 5.0), (0.0, 0.0, 0.0, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(pts, "ex double, ey double, ez double, sx double, sy double, sz double")
    rows = df.select(ray_basis(*[F.col(c) for c in df.columns]).alias("b")).collect()
    for r in rows[:2]:
        p, sh, sv = (np.array([v.x, v.y, v.z]) for v in (r.b.p, r.b.sh, r.b.sv))
        for v in (p, sh, sv):
            assert np.linalg.norm(v) == pytest.approx(1.0)
        assert p @ sh == pytest.approx(0.0, abs=1e-12) and p @ sv == pytest.approx(0.0, abs=1e-12)
        assert sh[2] == 0.0
    assert rows[0].b.p.z == pytest.approx(12 / 13)
    assert rows[2].b.p is None


def test_messages_round_trip(spark):
    df = spark.createDataFrame([("47", dt.datetime(2026, 3, 2, 1), 1.5), ("12", dt.datetime(2026, 3, 2, 2), None)],
                               "sensor string, time timestamp, value double")
    msgs = messages.to_messages(df, ["sensor"], "time")
    assert [r.key for r in msgs.collect()] == ["47", "12"]
    back = messages.from_messages(msgs, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_pack_samples_round_trip(spark):
    x = [0.5, -1.25, float("nan"), 3.0e6]
    df = spark.createDataFrame([(x,), ([],)], "s array<double>")
    back = df.select(messages.unpack_samples(messages.pack_samples(F.col("s"))).alias("s")).collect()
    got = back[0].s
    assert got[0] == 0.5 and got[1] == -1.25 and math.isnan(got[2]) and got[3] == 3.0e6
    assert back[1].s == []


def test_run_stages_removes_blacklisted_before_each(spark):
    df = spark.createDataFrame([("1", 1.0), ("47", 2.0), ("88", 3.0)], "sensor string, v double")
    seen = []

    def stage(d):
        seen.append(sorted(r.sensor for r in d.select("sensor").collect()))
        return d.withColumn("v", F.col("v") * 2)

    out = run_stages(df, [stage, stage], blacklist=["47"])
    assert seen == [["1", "88"], ["1", "88"]]
    assert sorted((r.sensor, r.v) for r in out.collect()) == [("1", 4.0), ("88", 12.0)]


def test_apply_per_key_reports_failures(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", -1.0)], "sensor string, v double")

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        if (pdf["v"] < 0).any():
            raise ValueError("negative sample")
        return pd.DataFrame({"sensor": [pdf["sensor"].iloc[0]], "total": [pdf["v"].sum()]})

    rows = {r.sensor: r for r in apply_per_key(df, ["sensor"], fn, "sensor string, total double").collect()}
    assert rows["a"].total == 3.0 and rows["a"].error is None
    assert rows["b"].total is None and "negative sample" in rows["b"].error


def test_recover_late_events_returns_only_missed_reviewed_events(spark, sf01):
    import os
    from minequake.operators import events as ev
    from minequake.plans import catalog as plan
    up = ev.flatten_events(ev.current_versions(spark.read.parquet(os.path.join(sf01, "quake_events.parquet"))))
    as_of = up.agg(F.max("time_utc")).first()[0] + dt.timedelta(hours=2)
    got = plan.recover_late_events(spark, sf01, as_of=as_of, days=30.0).collect()
    stored = {r.event_id for r in spark.read.parquet(os.path.join(sf01, "event_catalog.parquet"))
              .select("event_id").collect()}
    times = {r.event_id: (r.time_utc, r.evaluation_mode) for r in up.collect()}
    assert got
    for r in got:
        assert r.event_id not in stored
        t, mode = times[r.event_id]
        assert as_of - dt.timedelta(days=30) <= t <= as_of - dt.timedelta(hours=1)
        assert mode != "automatic"

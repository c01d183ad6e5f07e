"""Jobs around analyst picks: what is solved anew, what is stored, and how automatic picks compare."""

from __future__ import annotations

import os
from statistics import median

import pytest
from pyspark.sql import functions as F

from minequake.operators import events as ev
from minequake.plans import characterize, reviewed
from minequake.sources import catalog_io
from tests.folders import with_table


def test_edited_picks_give_a_new_preferred_origin(spark, data_dir, scratch):
    root, store = os.path.join(data_dir, "sf0.1"), os.path.join(scratch, "store")
    found = {r["event_id"]: r for r in reviewed.recharacterize_reviewed_events(spark, root, store).collect()}
    assert any(r["magnitude"] is not None for r in found.values()) and all(r["n_picks"] >= 4 for r in found.values())

    path = catalog_io.latest_snapshot(spark, store)
    stored = spark.read.parquet(f"{path}/quake_events.parquet")
    flat = {r["event_id"]: r for r in ev.flatten_events(stored).collect()}
    assert flat.keys() == found.keys()
    assert all((flat[i]["time_utc"], flat[i]["x"]) == (r["origin_time"], r["x"]) for i, r in found.items())
    assert all(r["magnitude"] is None or flat[i]["magnitude"] == r["magnitude"] for i, r in found.items())
    old = ev.current_versions(spark.read.parquet(f"{root}/quake_events.parquet")).select("event_id", F.size("origins").alias("n"))
    assert stored.join(old, "event_id").where("size(origins) <> n + 1").count() == 0
    sensors = spark.read.parquet(f"{root}/sensors.parquet").count()
    assert spark.read.parquet(f"{path}/rays.parquet").count() == 2 * sensors * len(found)


def test_picks_off_the_preferred_origin_change_nothing(spark, sf01, scratch):
    feed = spark.read.parquet(f"{sf01}/quake_events.parquet")
    # A made-up pick that no arrival refers to.
    stray = F.transform(F.slice("picks", 1, 1), lambda p: p.withField("pick_id", F.lit("stray")).withField("time", F.lit("2020-01-01").cast("timestamp")))
    changed = with_table(sf01, "quake_events", feed.withColumn("picks", F.concat("picks", stray)), scratch)
    before, after = (sorted(reviewed.recharacterize_reviewed_events(spark, r).collect()) for r in (sf01, changed))
    assert before and before == after


def test_waveforms_are_measured_once(spark, sf01, monkeypatch):
    given = []

    def noting(step):
        return lambda first, *args, **options: given.append(first) or step(first, *args, **options)

    monkeypatch.setattr(reviewed, "event_results", noting(reviewed.event_results))
    monkeypatch.setattr(reviewed.cat, "source_parameters", noting(reviewed.cat.source_parameters))
    reviewed.recharacterize_reviewed_events(spark, sf01)
    # Both steps use what they are given several times, so it must be stored and not hold the steps before it.
    assert len(given) == 2 and not any("FlatMapGroups" in g._jdf.queryExecution().toString() for g in given)


def test_pick_errors_match_a_direct_computation(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    events = ev.current_versions(spark.read.parquet(f"{root}/quake_events.parquet"))
    traces = {tuple(r) for r in spark.read.parquet(f"{root}/event_traces.parquet").where("kind = 'fixed'").select("event_id", "sensor").distinct().collect()}
    known = {r[0] for r in spark.read.parquet(f"{root}/sensors.parquet").select("sensor").collect()}
    analyst = {}
    for r in ev.resolve_arrivals(events.where(ev.is_reviewed(events))).collect():
        if (r["event_id"], r["sensor"]) in traces and r["sensor"] in known:
            key = r["event_id"], r["sensor"], r["phase"]
            analyst[key] = min(r["pick_time"], analyst.get(key, r["pick_time"]))
    automatic = {(r["event_id"], r["sensor"], r["phase"]): r["pick_time"] for r in characterize.pick_phases(spark, root).collect()}
    want = {}
    for key, time in analyst.items():
        want.setdefault(key[1:], []).append((automatic[key] - time).total_seconds() if automatic.get(key) else None)
    got = {(r["sensor"], r["phase"]): r for r in reviewed.pick_quality_report(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, errors in want.items():
        both = [e for e in errors if e is not None]
        row = got[key]
        assert (row["n_analyst"], row["n_both"]) == (len(errors), len(both))
        if both:
            assert row["median_error"] == pytest.approx(median(both), abs=1e-9)
            assert row["spread"] == pytest.approx(median(abs(e - median(both)) for e in both), abs=1e-9)
            assert row["within_5ms"] == pytest.approx(sum(abs(e) <= 0.005 for e in both) / len(both))

"""Full ingestion: what is stored, and that a second run finds nothing new."""

from __future__ import annotations

import math
import os

import pytest

from minequake.operators import scoring
from minequake.plans import events as plan
from minequake.plans.ingestion import preprocess_events
from minequake.sources import catalog_io


def test_new_events_are_stored_once(spark, data_dir, scratch):
    root, store = os.path.join(data_dir, "sf0.1"), os.path.join(scratch, "store")
    found = preprocess_events(spark, root, store).collect()
    fresh = {r["event_id"] for r in plan.ingest_new_events(spark, root).collect()}
    assert found and {r["event_id"] for r in found} <= fresh
    path = catalog_io.latest_snapshot(spark, store)
    catalog, traces, rays = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("event_catalog", "event_traces", "rays"))
    ids = {r["event_id"] for r in found}
    assert catalog.count() == spark.read.parquet(f"{root}/event_catalog.parquet").count() + len(found)
    assert {r[0] for r in traces.where("kind = 'fixed'").select("event_id").distinct().collect()} == ids
    sensors = spark.read.parquet(f"{root}/sensors.parquet").count()
    assert {tuple(r) for r in rays.groupBy("event_id").count().collect()} == {(i, 2 * sensors) for i in ids}
    assert all(r["event_type"] and (r["status"] == "preliminary") <= r["process"] for r in found)
    assert preprocess_events(spark, root, store).collect() == []


def test_linear_scores_by_hand(spark):
    weights = spark.createDataFrame([("a", "bias", 1.0), ("b", "magnitude", 2.0), ("b", "log_peak", 0.5), ("a", "log_context", 9.0), ("b", "depth_km", 1.0)],
                                    "label string, feature string, weight double")
    events = spark.createDataFrame([("e", 0.5, -2000.0), ("f", None, None)], "event_id string, magnitude double, z double")
    traces = spark.createDataFrame([("e", "fixed", 10.0, [1.0, -10.0, float("nan")]), ("e", "fixed", 1.0, [5.0]), ("f", "context", 1.0, [0.0])],
                                   "event_id string, kind string, calib double, samples array<double>")
    got = {r["event_id"]: r["class_scores"] for r in scoring.linear_scores(events, traces, weights).collect()}
    a, b = math.exp(1.0), math.exp(2.0 * 0.5 + 0.5 * 2.0 + 2.0)
    assert got["e"] == {"a": pytest.approx(a / (a + b)), "b": pytest.approx(b / (a + b))}
    assert got["f"] == {"a": pytest.approx(math.e / (1 + math.e)), "b": pytest.approx(1 / (1 + math.e))}

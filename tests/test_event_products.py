"""Clones of events, composite traces, cycle summaries and the event feed on small made-up rows."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from minequake.functions.time import from_epoch_ns, to_epoch_ns
from minequake.operators import production, traces
from minequake.plans.events import clone_at_detections
from minequake.streaming import jobs

T0 = datetime(2026, 3, 2, 8, 0, 0)


def test_clones_per_detection_or_one_alone(spark):
    at = [T0 + timedelta(seconds=s) for s in (0, 100, 203.9)]
    events = spark.createDataFrame([(f"e{i}", t, 1.0, 2.0, 3.0, 0.5, "blast") for i, t in enumerate(at)],
                                   "parent_id string, time_utc timestamp, x double, y double, z double, magnitude double, event_type string")
    hits = [at[0] - timedelta(seconds=1), at[0] + timedelta(seconds=3), at[0] + timedelta(seconds=3.1), at[2] + timedelta(seconds=1)]
    found = clone_at_detections(events, spark.createDataFrame([(h,) for h in hits], "detection_time timestamp")).collect()
    assert sorted((r["parent_id"], r["time_utc"]) for r in found) == [("e0", hits[0]), ("e0", hits[1]), ("e1", at[1]), ("e2", hits[3])]
    ids = [r[c] for r in found for c in ("event_id", "origin_id", "magnitude_id")]
    assert len(set(ids)) == len(ids)


def test_composite_uses_longest_channels_and_keeps_lost_samples(spark):
    rows = [("e", "fixed", "1", "X", T0 + timedelta(microseconds=40), [3.0, -3.0, float("nan")]),
            ("e", "fixed", "1", "Y", T0, [4.0, 4.0, 4.0]), ("e", "fixed", "1", "Z", T0, [9.0, 9.0]),
            ("e", "fixed", "2", "X", T0, [1.0]), ("e", "fixed", "2", "Y", T0 + timedelta(milliseconds=2), [5.0])]
    df = spark.createDataFrame(rows, "event_id string, kind string, sensor string, channel string, start_time timestamp, samples array<double>")
    one, two = sorted(traces.composite(df).collect(), key=lambda r: r["sensor"])
    assert one["samples"][:2] == [5.0, -5.0] and math.isnan(one["samples"][2])
    assert (one["start_time"], one["n_channels"]) == (T0, 2)
    assert (two["samples"], two["n_channels"]) == ([1.0], 1)


def test_cycle_summary_of_a_known_cycle(spark):
    cycles = spark.createDataFrame([("L1", T0, T0 + timedelta(days=1), "Present")],
                                   "heading string, start_time timestamp, end_time timestamp, last_cycle string")

    def row(minutes, function, status, measure, value):
        return ("L1", "Heading one", T0 + timedelta(minutes=minutes), "20260302P1", function, status, measure, value, minutes)
    activity = spark.createDataFrame(
        [row(0, "Drill", "Drilling", "Face chainage m", 41.5), row(60, "Charging", "Charging", "Task seconds", 5400.0),
         row(61, "Charging", "Charging", "Charged holes A", 12.0), row(62, "Charging", "Charging", "Explosive charged kg", 80.0)],
        "location_code string, heading string, time timestamp, shift_key string, function string, status string, measure string, value double, allocation_id long")
    blasts = spark.createDataFrame([("20260302P1", T0 + timedelta(hours=3), "L1", "FULL_ROUND", 3.5)],
                                   "shift_key string, time timestamp, location_code string, measure_code string, value double")
    got = production.cycle_summary(cycles, activity, blasts).first()
    assert (got["chainage"], float(got["charge_hours"]), got["holes"], got["explosive"]) == (41.5, 1.5, 12.0, 80.0)
    assert (got["shift_id"], got["blast_time"]) == ("20260302DS", T0 + timedelta(hours=3))


def test_epoch_round_trip_is_exact(spark):
    df = spark.range(0, 20000).select(F.timestamp_micros(F.col("id") * 7_654_321_987 + 1_772_409_600_000_001).alias("t"))
    assert df.where(from_epoch_ns(to_epoch_ns(F.col("t"))) != F.col("t")).count() == 0


def test_event_feed_settles_all_events_and_resumes(spark, sf01, scratch):
    origin = F.coalesce(F.expr("get(filter(origins, o -> o.origin_id = preferred_origin_id), 0).time"), F.expr("get(origins, 0).time"))
    located = spark.read.parquet(f"{sf01}/quake_events.parquet").where(origin.isNotNull()).select("event_id").distinct().count()
    first = jobs.stream_new_events(spark, sf01, sink=scratch).collect()
    again = jobs.stream_new_events(spark, sf01, sink=scratch).collect()
    assert len(first) == located and sorted(map(str, first)) == sorted(map(str, again))
    assert jobs.stream_new_events(spark, sf01, sink=scratch, more_to_come=True).count() < located

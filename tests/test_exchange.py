"""XML exchange of events: what is written reads back exactly."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from minequake.operators import events as ev
from minequake.sources import event_xml


def _comparable(df):
    return df.withColumn("class_scores", F.array_sort(F.map_entries("class_scores")))


def test_round_trip_of_the_sample_feed(spark, sf01, scratch):
    events = ev.current_versions(spark.read.parquet(os.path.join(sf01, "quake_events.parquet")))
    path = os.path.join(scratch, "xml")
    event_xml.write_event_xml(events, path)
    back = event_xml.read_event_xml(spark, path)
    assert back.count() == events.count()
    assert _comparable(events).exceptAll(_comparable(back)).count() == 0
    assert _comparable(back).exceptAll(_comparable(events)).count() == 0


def test_round_trip_of_odd_rows(spark, sf01, scratch):
    # Made-up events: no origins, an origin without arrivals, null type and
    # scores, a label with spaces and text that needs escaping.
    schema = spark.read.parquet(os.path.join(sf01, "quake_events.parquet")).schema
    t = dt.datetime(2026, 3, 2, 1, 2, 3, 456789)
    origin = {"origin_id": "o<1>", "time": t, "x": 1.5, "y": None, "z": -3.25, "uncertainty": None,
              "evaluation_mode": "manual", "evaluation_status": "reviewed & final", "arrivals": []}
    rows = [
        {"event_id": "a", "event_type": None, "preferred_origin_id": None, "preferred_magnitude_id": None,
         "origins": [], "magnitudes": [], "picks": [], "modified_at": t, "signal_score": None,
         "class_scores": None},
        {"event_id": "b", "event_type": "seismic event", "preferred_origin_id": "o<1>",
         "preferred_magnitude_id": "m", "origins": [origin],
         "magnitudes": [{"magnitude_id": "m", "origin_id": "o<1>", "mag": -0.7, "magnitude_type": "Mw",
                         "seismic_moment": 1.0e9, "corner_frequency": None, "potency": None, "energy": None,
                         "energy_p": None, "energy_s": None, "static_stress_drop": None,
                         "apparent_stress": None}],
         "picks": [{"pick_id": "p", "sensor": "12", "phase": "P", "time": t}], "modified_at": t,
         "signal_score": 0.5, "class_scores": {"ore pass noise": 0.25, "seismic event": 0.75}},
    ]
    events = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "odd-xml")
    event_xml.write_event_xml(events, path)
    back = event_xml.read_event_xml(spark, path)
    assert sorted(_comparable(back).collect()) == sorted(_comparable(events).collect())

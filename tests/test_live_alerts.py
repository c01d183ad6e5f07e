"""The live alarm log: late input, restarts and failed batches leave each alert once."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest

from minequake.operators import alerts as al
from minequake.streaming import alarms

START = datetime(2026, 3, 2)
BEATS = "source string, received_at timestamp, message string"
EVENTS = "event_id string, time_utc timestamp, status string, event_type string, magnitude double"


def rows_of(df):
    return sorted(map(tuple, df.select(*alarms.KEYS, "alert_level").collect()))


def expected(beats, events):
    return rows_of(alarms.silent_services(beats).union(alarms.large_events(events)))


def test_final_alerts_of_the_tables(spark, sf01, odd):
    for root in (sf01, odd):
        beats, events = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("heartbeats", "event_catalog"))
        got = rows_of(alarms.live_alerts(spark, root))
        assert got == expected(beats, events) and len(got) == len({r[:3] for r in got})


def test_late_rows_and_restarts(spark, scratch, monkeypatch):
    rng = random.Random(2)
    # Made-up heartbeats of two services with a long silence; some arrive hours late.
    minutes = [m for m in range(600) if not 100 < m < 260]
    beats = [(s, START + timedelta(minutes=m + 0.1), f'{{"last_heard": "{(START + timedelta(minutes=m)).isoformat()}Z"}}')
             for s in ("a", "b") for m in minutes]
    late = [("a", START + timedelta(minutes=500), f'{{"last_heard": "{(START + timedelta(minutes=m)).isoformat()}Z"}}') for m in (118, 170)]
    events = [(f"e{i}", START + timedelta(minutes=i), rng.choice(["accepted", "rejected"]), "seismic event", rng.choice([None, -1.0, 0.0, 2.5]))
              for i in range(60)]
    sink, seen_beats, seen_events = os.path.join(scratch, "sink"), [], []
    for i, (b, e) in enumerate([(beats[:700], events[:20]), (beats[700:] + beats[:5], events[20:]), (late, events[:0])]):
        seen_beats, seen_events = seen_beats + b, seen_events + e
        for rows, schema, name in ((b, BEATS, "heartbeats"), (e, EVENTS, "event_catalog")):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")
        if i == 1:
            # The run fails after the heartbeats were stored, before their alerts are.
            with monkeypatch.context() as m:
                m.setattr(al, "heartbeat_alerts", lambda *_: 1 / 0)
                with pytest.raises(Exception):
                    alarms.live_alerts(spark, scratch, sink)
        got = rows_of(alarms.live_alerts(spark, scratch, sink))
        assert got == expected(spark.createDataFrame(seen_beats, BEATS), spark.createDataFrame(seen_events, EVENTS))
    assert got == rows_of(alarms.live_alerts(spark, scratch, sink))

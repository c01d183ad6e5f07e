"""Live association: any order of onsets over any batches gives the batch job's detections."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

from minequake.operators.triggers import associate, unique_onsets
from minequake.plans import detection
from minequake.streaming import jobs

START = datetime(2026, 3, 2)


def made_up_triggers(seed: int):
    """Bursts of many sensors, some across bucket edges and one long swarm, over background noise."""
    rng = random.Random(seed)
    bursts = [rng.uniform(0, 7200) for _ in range(25)] + [599.9, 1199.2, 1200.4]
    bursts += [2300 + 0.9 * i for i in range(900)]
    rows = [(str(s), at + rng.uniform(0, 0.8)) for at in bursts for s in rng.sample(range(40), rng.randint(4, 12))]
    rows += [(str(rng.randrange(40)), rng.uniform(0, 7200)) for _ in range(500)]
    rows += rng.sample(rows, 50)
    rng.shuffle(rows)
    return [(s, START + timedelta(microseconds=int(t * 1e6)), None, None, "15Hz-hp") for s, t in rows]


def rows_of(df):
    return sorted((r.detection_time, r.support) for r in df.collect())


def test_late_and_repeated_onsets_over_several_batches_and_runs(spark, scratch):
    schema = "sensor string, on_time timestamp, off_time timestamp, amplitude double, band string"
    rows = made_up_triggers(8)
    table, sink = os.path.join(scratch, "sensor_triggers.parquet"), os.path.join(scratch, "sink")
    want = rows_of(associate(unique_onsets(spark.createDataFrame(rows, schema)), min_sensors=6))
    for part in (rows[:len(rows) // 3], rows[len(rows) // 3:len(rows) // 2], rows[len(rows) // 2:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(table)
        got = rows_of(jobs.stream_network_detections(spark, scratch, sink, min_sensors=6, max_files=1))
    assert len(want) > 100 and got == want
    assert rows_of(jobs.stream_network_detections(spark, scratch, sink, min_sensors=6)) == want


def test_stream_equals_batch(spark, sf01, odd):
    for root in (sf01, odd):
        assert rows_of(jobs.stream_network_detections(spark, root)) == rows_of(detection.associate_triggers(spark, root))

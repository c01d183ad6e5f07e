"""Live trigger detection: chunked input with carried state equals one pass."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import numpy as np

from minequake.operators import live_triggers as lt
from minequake.streaming import jobs


def _signal(rate=2000.0, seconds=3.0):
    """Made-up noise with two bursts."""
    rng = np.random.default_rng(4)
    n = int(rate * seconds)
    x = rng.normal(scale=0.1, size=n)
    for at in (0.8, 2.1):
        i = int(at * rate)
        x[i:i + 60] += np.sin(np.arange(60) * 0.9) * 5.0
    return x


def _run(pieces, rate=2000.0, start_us=1_000_000_000_000):
    out = []
    state = None
    for first, x in pieces:
        det = lt.SensorDetector(state, 20.0, 0.01, 0.1, 5.0, 3.0, 1.0, 0.01)
        det.feed(start_us + int(round(first * 1e6 / rate)), rate, x, out, "s")
        state = det.state()
    det = lt.SensorDetector(state, 20.0, 0.01, 0.1, 5.0, 3.0, 1.0, 0.01)
    det._flush(out, "s")
    return out


def test_chunks_with_carried_state_equal_one_pass():
    x = _signal()
    whole = _run([(0, x)])
    assert len(whole) == 2
    cuts = [0, 512, 1500, 1501, 2048, 4100, len(x)]
    pieces = [(a, x[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    # a re-sent piece overlapping samples already seen is skipped where it repeats
    pieces.insert(3, (1400, x[1400:1600]))
    chunked = _run(pieces)
    assert [(o[1], o[2]) for o in chunked] == [(o[1], o[2]) for o in whole]
    assert np.allclose([o[3] for o in chunked], [o[3] for o in whole])


def test_gap_restarts_the_detector():
    x = _signal()
    out = _run([(0, x[:3000]), (3000 + 5 * 2000, x[3000:])])
    assert all(o[0] == "s" for o in out)
    # the second run's first lta seconds cannot trigger
    starts = [o[1] for o in out]
    second_start = 1_000_000_000_000 + int(round((3000 + 5 * 2000) * 1e6 / 2000))
    assert all(not (second_start <= s < second_start + 100_000) for s in starts)


def test_any_order_of_chunks_gives_the_triggers_of_one_pass(spark, scratch):
    rate, begin = 500.0, datetime(2024, 3, 1, 12, 1, 30, tzinfo=timezone.utc)
    x = np.random.default_rng(8).normal(scale=0.1, size=int(rate * 400))
    for at in (5.0, 29.99, 60.0, 399.95):  # made-up bursts, one across a stretch's end and one still open at the end
        i = int(at * rate)
        x[i:i + 40] += 5 * np.sin(np.arange(len(x[i:i + 40])) * 0.9)
    chunks = [(a, a + 1000) for a in range(0, len(x), 950)]
    order = np.random.default_rng(3).permutation(len(chunks)).tolist()
    path = os.path.join(scratch, "recordings.parquet")
    for part in range(0, len(order), 12):
        rows = [("s", begin + timedelta(seconds=chunks[i][0] / rate), rate, x[slice(*chunks[i])].tolist(), None, None)
                for i in order[part:part + 12] + order[:2]]
        table = spark.createDataFrame(rows, "sensor string, time timestamp, sample_rate double, x array<double>, y array<double>, z array<double>")
        table.coalesce(1).write.mode("append").parquet(path)
    spark.createDataFrame([("s", 20.0)], "sensor string, resonance_hz double").write.parquet(os.path.join(scratch, "sensors.parquet"))
    start = int(begin.timestamp() * 1e6)
    want = _run([(0, x)], rate, start)
    got = sorted(jobs.detect_triggers_stream(spark, scratch, max_files=1).selectExpr("unix_micros(on_time)", "unix_micros(off_time)", "amplitude").collect())
    assert len(want) >= 4 and [tuple(r)[:2] for r in got] == [o[1:3] for o in want]
    assert np.allclose([r[2] for r in got], [o[3] for o in want])

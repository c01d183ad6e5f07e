"""Live segments: overlapping pieces of fixed windows that together hold every sample."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import numpy as np

from minequake.operators.live_segments import join_pieces
from minequake.streaming import jobs


def test_repeats_overlaps_and_gaps():
    x = np.arange(200, dtype=float)
    piece = lambda a, b: (a * 10_000, 100.0, [x[a:b], None, None])
    pieces = [piece(50, 90), piece(0, 30), piece(25, 50), piece(0, 10), piece(0, 30), piece(120, 200), piece(130, 140)]
    got = join_pieces(pieces, 1.5)
    assert [(s, c[0].tolist(), c[1]) for s, _, c in got] == [(0, x[:90].tolist(), None), (1_200_000, x[120:].tolist(), None)]


def test_chunks_in_any_order_lose_no_sample(spark, scratch):
    begin = datetime(2024, 3, 1, 12, 0, 0, 500_000, tzinfo=timezone.utc)
    x = np.arange(3000, dtype=float)
    x[700] = np.nan
    # Made-up chunks of 90 samples, each sharing 5 with the next; some are missing, late, cut short or sent again.
    cuts = [(a, a + 90) for a in range(0, 2900, 85) if a not in (850, 935)]
    order = np.random.default_rng(2).permutation(len(cuts)).tolist()
    sent = [cuts[i] for i in order] + [(0, 40), cuts[3], cuts[20]]
    path = os.path.join(scratch, "recordings.parquet")
    for part in range(0, len(sent), 9):
        rows = [("s", begin + timedelta(milliseconds=10 * a), 100.0, x[a:b].tolist(), None, x[a:b].tolist()) for a, b in sent[part:part + 9]]
        table = spark.createDataFrame(rows, "sensor string, time timestamp, sample_rate double, x array<double>, y array<double>, z array<double>")
        table.coalesce(1).write.mode("append").parquet(path)
    got = jobs.stream_recording_segments(spark, scratch, max_files=1).orderBy("start_time").collect()
    seen = np.zeros(3000, int)
    for r in got:
        first = round((r["start_time"].replace(tzinfo=timezone.utc) - begin).total_seconds() * 100)
        assert r["y"] is None and r["n_samples"] == len(r["x"]) <= 202
        assert np.array_equal(r["x"], x[first:first + r["n_samples"]], equal_nan=True)
        seen[first:first + r["n_samples"]] += 1
    want = np.zeros(3000, bool)
    for a, b in cuts:
        want[a:b] = True
    assert np.array_equal(seen > 0, want) and seen.max() == 2

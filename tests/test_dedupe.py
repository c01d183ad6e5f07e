"""Near-duplicate removal against a brute-force pairwise check."""

from __future__ import annotations

import datetime as dt

import numpy as np

from minequake.operators import catalog as cat


def test_drop_near_duplicates_matches_brute_force(spark):
    rng = np.random.default_rng(21)
    t0 = dt.datetime(2026, 3, 2)
    # made-up times: clusters, exact ties, a pair exactly one second apart and
    # events on both sides of bucket edges
    offsets = sorted(set(rng.integers(0, 40_000_000, 120).tolist()))
    offsets += [5_000_000, 5_000_000, 6_000_000, 59_999_999, 60_000_000, 61_000_001]
    rows = [(f"e{i:03d}", t0 + dt.timedelta(microseconds=int(o))) for i, o in enumerate(offsets)]
    df = spark.createDataFrame(rows, "event_id string, time_utc timestamp")
    got = sorted(r.event_id for r in cat.drop_near_duplicates(df, 1.0).collect())
    want = []
    for k, t in rows:
        dup = any(k2 != k and t - dt.timedelta(seconds=1) <= t2 <= t and (t2 < t or k2 < k) for k2, t2 in rows)
        if not dup:
            want.append(k)
    assert got == sorted(want)

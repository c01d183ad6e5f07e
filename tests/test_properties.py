"""Bucketed and island-split operators equal their naive, sequential definitions."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

from minequake.operators import catalog as cat
from minequake.operators import triggers as tg

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def us(t):
    return int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)


def random_onsets(seed, n_bursts=6, n_noise=120, span_s=1200):
    rng = np.random.default_rng(seed)
    rows = set()
    for _ in range(n_bursts):
        c = rng.uniform(0, span_s)
        k = rng.integers(8, 20)
        for s in rng.choice(40, size=k, replace=False):
            rows.add((str(s), round(c + rng.uniform(0, 0.9), 6)))
    for _ in range(n_noise):
        rows.add((str(rng.integers(0, 40)), round(rng.uniform(0, span_s), 6)))
    # Bursts straddling a 600 s bucket edge exercise the halo.
    for s in range(12):
        rows.add((str(s), 599.7 + 0.05 * s))
    return sorted(rows)


def naive_support(rows, window_us=1_000_000):
    t = np.array([int(round(x * 1e6)) for _, x in rows])
    s = [a for a, _ in rows]
    out = {}
    for i in range(len(rows)):
        out[(s[i], t[i])] = len({s[j] for j in range(len(rows)) if t[i] <= t[j] < t[i] + window_us})
    return out


def naive_associate(rows, min_sensors=10, window=1_000_000, before=500_000, after=1_500_000):
    alive = [(s, int(round(x * 1e6))) for s, x in rows]
    out = []
    while alive:
        best = None
        for s, t in sorted(alive, key=lambda r: (r[1], r[0])):
            n = len({a for a, b in alive if t <= b < t + window})
            if best is None or n > best[0]:
                best = (n, t)
        if best[0] <= min_sensors:
            break
        te = best[1]
        out.append((te, best[0]))
        alive = [(a, b) for a, b in alive if not (te - before <= b <= te + after)]
    return sorted(out)


def onsets_df(spark, rows):
    return spark.createDataFrame([(s, T0 + dt.timedelta(seconds=x)) for s, x in rows], "sensor string, on_time timestamp")


def test_count_coincident_equals_naive(spark):
    rows = random_onsets(1)
    got = {(r.sensor, us(r.on_time) - us(T0)): r.n_sensors
           for r in tg.count_coincident(onsets_df(spark, rows), 1.0, bucket_s=600.0).collect()}
    want = naive_support(rows)
    assert got == want


def test_island_association_equals_global_greedy(spark):
    for seed in (2, 3):
        rows = random_onsets(seed)
        got = sorted((us(r.detection_time) - us(T0), r.support) for r in tg.associate(onsets_df(spark, rows)).collect())
        assert got == naive_associate(rows)


def test_association_thresholds(spark):
    ten = [(str(s), 10.0 + 0.01 * s) for s in range(10)]
    eleven = [(str(s), 10.0 + 0.01 * s) for s in range(11)]
    assert tg.associate(onsets_df(spark, ten)).count() == 0
    assert [us(r.detection_time) - us(T0) for r in tg.associate(onsets_df(spark, eleven)).collect()] == [10_000_000]
    burst2 = [(str(s), 1.5) for s in range(11)]
    first = [(str(s), 0.0) for s in range(11)]
    assert tg.associate(onsets_df(spark, first + burst2)).count() == 1
    later = [(str(s), 1.500001) for s in range(11)]
    assert tg.associate(onsets_df(spark, first + later)).count() == 2


def test_coincidence_chains_equal_sequential_scan(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        on = rng.uniform(0, 1500)
        rows.append((str(rng.integers(0, 30)), on, on + rng.uniform(0.01, 3.5)))
    rows.append(("1", 599.9, 600.4))
    rows.append(("2", 600.3, 600.5))
    df = spark.createDataFrame([(s, T0 + dt.timedelta(seconds=a), T0 + dt.timedelta(seconds=b), None, "15Hz-hp")
                                for s, a, b in rows],
                               "sensor string, on_time timestamp, off_time timestamp, amplitude double, band string")
    got = sorted((us(r.start_time), r.n_triggers) for r in tg.coincidence_triggers(df, min_count=2).collect())
    trig = sorted(((us(T0 + dt.timedelta(seconds=a)), us(T0 + dt.timedelta(seconds=b)), s) for s, a, b in rows))
    trig = [t for t in trig if t[1] - t[0] <= 3_000_000]
    chains, cur, reach = [], [], None
    for t in trig:
        if reach is not None and t[0] > reach:
            chains.append(cur)
            cur = []
        cur.append(t)
        reach = t[1] if reach is None or t[0] > reach else max(reach, t[1])
    chains.append(cur)
    want = sorted((c[0][0], len(c)) for c in chains if len({x[2] for x in c}) >= 2)
    assert got == want


def test_without_neighbor_equals_naive(spark):
    rng = np.random.default_rng(7)
    inc = [(f"i{i}", T0 + dt.timedelta(seconds=float(rng.uniform(0, 7200)))) for i in range(200)]
    sto = [(f"s{i}", T0 + dt.timedelta(seconds=float(rng.uniform(0, 7200)))) for i in range(300)]
    sto.append(("edge", inc[0][1] + dt.timedelta(seconds=0.5)))
    a = spark.createDataFrame(inc, "event_id string, time_utc timestamp")
    b = spark.createDataFrame(sto, "event_id string, time_utc timestamp")
    got = {r.event_id for r in cat.without_neighbor(a, b, 0.5).collect()}
    want = {e for e, t in inc if all(abs(us(t) - us(u)) > 500_000 for _, u in sto)}
    assert got == want and "i0" not in got


def naive_mean_shift(pts, bw, tol, rounds=300):
    centres = []
    for p in pts:
        c = p.copy()
        for _ in range(rounds):
            m = pts[np.sqrt(((pts - c) ** 2).sum(axis=1)) <= bw].mean(axis=0)
            done = np.sqrt(((m - c) ** 2).sum()) < tol
            c = m
            if done:
                break
        centres.append(tuple(c))
    uniq = sorted(set(centres))
    strength = {c: int((np.sqrt(((pts - np.array(c)) ** 2).sum(axis=1)) <= bw).sum()) for c in uniq}
    order = sorted(uniq, key=lambda c: (-strength[c], c))
    kept = []
    for c in order:
        if all(np.sqrt(((np.array(c) - np.array(k)) ** 2).sum()) > bw for k in kept):
            kept.append(c)
    return kept


def test_tumbling_stream_equals_batch(spark, data_dir):
    from minequake.streaming import jobs, records
    from minequake.tables import load
    root = os.path.join(data_dir, "odd")
    streamed = {(r.sensor, r.channel, r.window_start): r.n_chunks for r in jobs.tumbling_record_counts(spark, root).collect()}
    rec = load(spark, root, "recordings").dropDuplicates(["sensor", "time", "end_time", "sample_count", "sample_rate"])
    batch = {(r.sensor, r.channel, r.window_start): r.n_chunks
             for r in records.tumbling_counts(records.chunk_channels(rec)).collect()}
    assert streamed == batch

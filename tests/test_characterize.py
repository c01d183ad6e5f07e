"""Characterization kernels against brute force and synthetic signals with known answers."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from minequake.operators import characterize as ch


def test_energy_ratio_pick_matches_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(50):
        n = int(rng.integers(60, 200))
        e = rng.random(n) ** 4
        center, half, nb, na = int(rng.integers(0, n)), int(rng.integers(1, 30)), int(rng.integers(1, 10)), \
            int(rng.integers(1, 10))
        got = ch.energy_ratio_pick(e, center, half, nb, na)
        best, best_r = None, -1.0
        for i in range(center - half, center + half + 1):
            if i - nb < 0 or i + na > n:
                continue
            r = e[i:i + na].sum() / e[i - nb:i].sum()
            if r > best_r:
                best, best_r = i, r
        if best is None:
            assert got is None
        else:
            assert got[0] == best
            assert got[1] == pytest.approx(10 * math.log10(best_r))


def test_energy_ratio_pick_finds_onset():
    e = np.full(1000, 1e-6)
    e[400:] = 1.0
    idx, snr = ch.energy_ratio_pick(e, 380, 50, 10, 15)
    assert idx == 400 and snr > 50


def test_first_pulse_on_a_single_lobe():
    rate = 1000.0
    d = np.zeros(200)
    d[50:60] = -np.sin(np.linspace(0, np.pi, 12)[1:-1])
    sign, peak, area, dur = ch.first_pulse(d, rate, 48)
    assert sign == -1
    assert peak == pytest.approx(np.abs(d).max())
    assert area == pytest.approx(np.abs(d[50:60]).sum() / rate)
    assert dur == pytest.approx(10 / rate)


def test_brune_fit_recovers_plateau_and_corner():
    f = np.linspace(1, 1500, 3000)
    amp = 3e-9 / (1 + (f / 180.0) ** 2)
    plateau, fc, misfit = ch.brune_fit(amp, f, 20.0, 1200.0, n_corners=400)
    assert fc == pytest.approx(180.0, rel=0.02)
    assert plateau == pytest.approx(3e-9, rel=0.02)
    assert misfit < 0.01


def test_p_radiation_nodal_planes():
    # A vertical strike-slip fault striking north: P radiation vanishes along
    # strike and across it, and is largest at 45 degrees.
    s, d, r = 0.0, math.radians(90), 0.0
    horiz = math.radians(90)
    assert abs(ch.p_radiation(s, d, r, 0.0, horiz)) < 1e-12
    assert abs(ch.p_radiation(s, d, r, math.radians(90), horiz)) < 1e-12
    assert ch.p_radiation(s, d, r, math.radians(45), horiz) == pytest.approx(1.0)
    assert ch.p_radiation(s, d, r, math.radians(135), horiz) == pytest.approx(-1.0)


def test_mechanism_search_recovers_a_known_double_couple():
    import pandas as pd
    rng = np.random.default_rng(7)
    az = rng.uniform(0, 360, 40)
    to = rng.uniform(10, 170, 40)
    true = (40.0, 60.0, 90.0)
    pol = np.sign(ch.p_radiation(*np.radians(true), np.radians(az), np.radians(to)))
    pdf = pd.DataFrame({"event_id": "e", "azimuth": az, "takeoff_angle": to, "polarity": pol})
    out = ch._mechanism_group(pdf, 10.0)
    assert int(out["misfits"].iloc[0]) == 0
    best = tuple(out[["strike", "dip", "rake"]].iloc[0])
    pred = np.sign(ch.p_radiation(*np.radians(best), np.radians(az), np.radians(to)))
    assert (pred == pol).all()


def _trace_rows(spark):
    """Made-up two-sensor event: a Ricker-like P pulse on three aligned channels
    of sensor A, a NaN-holed trace on sensor B, and an arrival after B's end."""
    rate = 2000.0
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    n = 2000
    tt = np.arange(n) / rate
    pulse = (1 - 2 * (math.pi * 60 * (tt - 0.5)) ** 2) * np.exp(-(math.pi * 60 * (tt - 0.5)) ** 2)
    rows = []
    for ch_name, gain in (("X", 0.6), ("Y", 0.0), ("Z", 0.8)):
        jitter = dt.timedelta(microseconds=20 if ch_name == "Y" else 0)
        rows.append(("e1", "A", ch_name, t0 + jitter, rate, 1.0, [float(v) for v in pulse * gain * 1000]))
    holed = [float(v) for v in pulse * 1000]
    holed[10] = float("nan")
    rows.append(("e1", "B", "Z", t0, rate, 1.0, holed))
    traces = spark.createDataFrame(rows, "event_id string, sensor string, channel string, start_time timestamp, "
                                         "sample_rate double, calib double, samples array<double>")
    arrivals = spark.createDataFrame(
        [("e1", "A", "a1", "P", t0 + dt.timedelta(seconds=0.49)),
         ("e1", "B", "a2", "P", t0 + dt.timedelta(seconds=0.49)),
         ("e1", "A", "a3", "S", t0 + dt.timedelta(seconds=5.0))],
        "event_id string, sensor string, arrival_id string, phase string, pick_time timestamp")
    origins = spark.createDataFrame([("e1", 0.0, 0.0, 0.0)], "event_id string, ox double, oy double, oz double")
    chans = [{"code": "X", "cx": 1.0, "cy": 0.0, "cz": 0.0}, {"code": "Y", "cx": 0.0, "cy": 1.0, "cz": 0.0},
             {"code": "Z", "cx": 0.0, "cy": 0.0, "cz": 1.0}]
    sensors = spark.createDataFrame(
        [("A", "acceleration", None, None, 300.0, 0.0, 400.0, chans),
         ("B", "acceleration", None, None, 0.0, 300.0, 0.0, chans)],
        "sensor string, motion string, resonance_hz double, damping double, x double, y double, z double, "
        "channels array<struct<code:string,cx:double,cy:double,cz:double>>")
    return traces, arrivals, origins, sensors


def test_measure_arrivals_on_made_up_traces(spark):
    traces, arrivals, origins, sensors = _trace_rows(spark)
    rows = ch.measure_arrivals(traces, arrivals, origins, sensors).collect()
    # B holds a NaN, so only A's P arrival inside the trace is measured.
    assert [(r.sensor, r.arrival_id) for r in rows] == [("A", "a1")]
    r = rows[0]
    assert r.n_channels == 3
    assert r.distance == pytest.approx(500.0)
    assert r.polarity in (1, -1)
    assert r.peak_displacement > 0 and r.pulse_area > 0 and r.velocity_integral > 0
    assert 20.0 <= r.corner_frequency <= 800.0


def test_moment_and_energy_aggregate_per_event(spark):
    m = spark.createDataFrame(
        [("e1", "P", 100.0, 3, 1e-9, 2e-9, 1e-6), ("e1", "P", 10.0, 3, 3e-9, 4e-9, 2e-6),
         ("e1", "S", 200.0, 1, 5e-9, 5e-9, 3e-6), ("e2", "S", 50.0, 3, None, None, None)],
        "event_id string, phase string, distance double, n_channels int, pulse_area double, plateau double, "
        "velocity_integral double")
    mw = {r.event_id: r for r in ch.moment_magnitude(m, "frequency", 5800.0, 3400.0).collect()}
    m0 = sorted(4 * math.pi * 2700 * 5800.0 ** 3 * max(d, 20.0) * p / 0.52 for d, p in ((100.0, 2e-9), (10.0, 4e-9)))
    assert set(mw) == {"e1"}
    assert mw["e1"].n_measures == 2
    assert mw["e1"].seismic_moment == pytest.approx(sum(m0) / 2)
    assert mw["e1"].moment_magnitude == pytest.approx(2 / 3 * (math.log10(sum(m0) / 2) - 9.1))
    en = {r.event_id: r for r in ch.radiated_energy(m, 5800.0, 3400.0).collect()}
    ep = sorted(4 * math.pi * 2700 * 5800.0 * d * d * v for d, v in ((100.0, 1e-6), (10.0, 2e-6)))
    es = 4 * math.pi * 2700 * 3400.0 * 200.0 ** 2 * 3e-6
    assert en["e1"].energy_p == pytest.approx(sum(ep) / 2)
    assert en["e1"].energy_s == pytest.approx(es)
    assert en["e1"].energy == pytest.approx(sum(ep) / 2 + es)


def _synthetic_event(grid, src, origin_us, rate=2000.0, n=4000):
    """Made-up impulsive arrivals at six sensors around a known source."""
    import pandas as pd
    sensors = [(1100.0, 2100.0, -900.0), (2500.0, 2100.0, -900.0), (1100.0, 3200.0, -300.0),
               (2500.0, 3200.0, -300.0), (1800.0, 2600.0, -950.0), (1800.0, 2600.0, -200.0)]
    start_us = origin_us - 200_000
    rows = []
    for k, (x, y, z) in enumerate(sensors):
        d = math.dist(src, (x, y, z))
        i = int(round(((origin_us - start_us) / 1e6 + d / 5800.0) * rate))
        sig = np.zeros(n)
        sig[i:i + 20] = np.hanning(20) * 100.0
        rows.append({"event_id": "e", "sensor": str(k), "channel": "Z",
                     "start_time": pd.Timestamp(start_us, unit="us"), "sample_rate": rate, "samples": sig,
                     "sx": x, "sy": y, "sz": z})
    return pd.DataFrame(rows)


def test_stacking_recovers_a_known_source():
    from minequake.operators import stacking as st
    from minequake.operators.grid import Grid
    grid = Grid()
    src = (grid.x0 + 14 * grid.spacing, grid.y0 + 9 * grid.spacing, grid.z0 + 7 * grid.spacing)
    origin_us = 1_772_409_600_000_000
    out = st.locate_group(_synthetic_event(grid, src, origin_us), ["event_id"], grid, 5800.0, 500.0, 3)
    r = out.iloc[0]
    assert math.dist((r["x"], r["y"], r["z"]), src) <= grid.spacing
    assert abs(r["origin_time"].value // 1000 - origin_us) < 15_000
    assert r["power"] > 0.8 and r["n_sensors"] == 6


def test_trim_pads_without_per_sample_lookups(spark):
    from pyspark.sql import functions as F
    from minequake.operators import traces as tr
    t0 = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame([(t0, 10.0, [1.0, 2.0, 3.0, 4.0])], "start_time timestamp, rate double, s array<double>")
    cases = [(-0.2, 0.14, [0.0, 0.0, 1.0, 2.0]), (-0.2, 0.15, [0.0, 0.0, 1.0, 2.0, 3.0]), (0.1, 0.6, [2.0, 3.0, 4.0, 0.0, 0.0, 0.0]),
             (-0.1, 0.4, [0.0, 1.0, 2.0, 3.0, 4.0, 0.0]), (0.5, 0.7, [0.0, 0.0, 0.0]), (0.1, 0.2, [2.0, 3.0])]
    for lo, hi, want in cases:
        lo_c = F.lit(t0 + dt.timedelta(seconds=lo)) if lo >= 0 else F.lit(t0 - dt.timedelta(seconds=-lo))
        got = df.select(tr.trim(F.col("s"), F.col("start_time"), F.col("rate"), lo_c,
                                F.lit(t0 + dt.timedelta(seconds=hi)), pad=True).alias("c")).first().c
        assert got.samples == want
        assert got.start_time == t0 + dt.timedelta(seconds=round(lo, 1))


def test_characterize_events_writes_a_merged_snapshot(spark, sf01, scratch):
    import glob
    import os
    from minequake.plans import characterize as plan
    out = os.path.join(scratch, "characterized")
    updated = plan.characterize_events(spark, sf01, out=out, processed_at="2026-04-01 00:00:00")
    assert not any("event_traces" in file for file in updated.inputFiles()), "waveforms are measured once"
    rows = updated.collect()
    catalog = spark.read.parquet(os.path.join(sf01, "event_catalog.parquet"))
    assert rows and len({r.event_id for r in rows}) == len(rows)
    assert all(r.npick > 0 and str(r.modified_at).startswith("2026-04-01") for r in rows)
    snap = glob.glob(os.path.join(out, "catalog", "snapshot-*"))
    assert len(snap) == 1
    merged = spark.read.parquet(snap[0])
    assert merged.count() == catalog.count()
    assert merged.select("event_id").distinct().count() == catalog.count()
    assert glob.glob(os.path.join(out, "rays", "snapshot-*"))


def test_picks_find_p_and_s_despite_a_biased_prediction():
    import pandas as pd
    rate = 1000.0
    rng = np.random.default_rng(6)
    # made-up record: noise, P onset at 400, decaying P coda, stronger S onset at 700
    x = rng.normal(scale=0.01, size=1500)
    x[400:] += rng.normal(scale=1.0, size=1100) * np.exp(-np.arange(1100) / 150.0)
    x[700:] += rng.normal(scale=4.0, size=800) * np.exp(-np.arange(800) / 200.0)
    start = pd.Timestamp("2026-03-02 00:00:00")
    shift = pd.Timedelta(milliseconds=150)
    pdf = pd.DataFrame({"event_id": ["e"], "sensor": ["s"], "channel": ["Z"], "start_time": [start],
                        "sample_rate": [rate], "samples": [x],
                        "p_time": [start + pd.Timedelta(milliseconds=400) + shift],
                        "s_time": [start + pd.Timedelta(milliseconds=700) + shift]})
    out = ch._pick_group(pdf, 0.5, 0.010, 0.015).set_index("phase")
    assert abs((out.loc["P", "pick_time"] - start) / pd.Timedelta(milliseconds=1) - 400) <= 2
    # S rides on the P coda; an energy ratio over 10/15 ms windows resolves it to
    # within the after-window length
    assert abs((out.loc["S", "pick_time"] - start) / pd.Timedelta(milliseconds=1) - 700) <= 15

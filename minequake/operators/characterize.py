"""Event characterization from waveforms: picks, pulse measures, spectra,
energy, moment magnitude and focal mechanisms.

The work is split the Spark way. Arrivals, origins and sensor geometry are
joined to the channel traces with ordinary joins; one grouped NumPy step per
(event, sensor) turns that sensor's channels (at most three rows) into one row
per arrival with every waveform measure at once; per-event results are then
aggregates (medians, ``min_by``) over those rows. Only the focal-mechanism
grid search runs per event, over that event's polarities, which are bounded by
the sensor inventory.

Definitions (SI units; ``R`` distance, ``v`` wave speed, ``rho`` density):

- pick: the time maximizing ``10 log10(energy after / energy before)`` within a
  search half-width of the predicted arrival (energy-ratio picking); S is
  searched around the P pick plus the predicted S - P delay, after P;
- first pulse: the run of one sign around the first displacement extremum after
  the pick that rises above the pre-pick noise; polarity is its sign along the
  ray for P (positive = away from the source), peak its largest magnitude and
  area its integral (the zero-frequency level of the pulse spectrum);
- spectrum: ``plateau / (1 + (f / fc)^2)`` fitted in log amplitude (Brune 1970);
- energy: ``4 pi rho v R^2 * integral of velocity^2`` (Boatwright and Fletcher 1984);
- moment: ``M0 = 4 pi rho v^3 R * plateau / F``, ``F`` 0.52 for P and 0.63 for S;
  ``Mw = (2/3)(log10 M0 - 9.1)`` (Hanks and Kanamori 1979);
- focal mechanism: the double couple whose P radiation sign disagrees with the
  fewest observed first motions (Hardebeck and Shearer 2002).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minequake.operators.grid import checked_broadcast
from minequake.operators.response import _remove_one

RHO = 2700.0
RADIATION = {"P": 0.52, "S": 0.63}

MEASURE_SCHEMA = (
    "event_id string, sensor string, arrival_id string, phase string, pick_time timestamp, "
    "distance double, n_channels int, polarity int, peak_displacement double, pulse_area double, "
    "pulse_duration double, plateau double, corner_frequency double, spectral_misfit double, "
    "velocity_integral double"
)

PICK_SCHEMA = ("event_id string, sensor string, phase string, predicted_time timestamp, "
               "pick_time timestamp, snr_db double")


# ---------------------------------------------------------------- NumPy kernels

def energy_ratio_pick(energy: np.ndarray, center: int, half: int, n_before: int, n_after: int,
                      not_before: int | None = None):
    """Index in ``[center - half, center + half]`` (and not before ``not_before``)
    maximizing the energy ratio of ``n_after`` samples from it over ``n_before``
    samples before it, and that ratio in dB. Returns None when no candidate has
    both windows inside."""
    n = len(energy)
    lo = max(center - half, n_before, not_before if not_before is not None else 0)
    hi = min(center + half, n - n_after)
    if hi < lo:
        return None
    # Window sums by convolution, not differences of a running sum: the quiet
    # window before an onset can be many orders below the total energy.
    idx = np.arange(lo, hi + 1)
    after = np.convolve(energy, np.ones(n_after), "valid")[idx]
    before = np.convolve(energy, np.ones(n_before), "valid")[idx - n_before]
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(before > 0, after / before, np.where(after > 0, np.inf, 0.0))
    if not np.isfinite(ratio).any() and not (ratio > 0).any():
        return None
    k = int(np.argmax(ratio))
    r = ratio[k]
    return int(idx[k]), (float(10 * np.log10(r)) if np.isfinite(r) and r > 0 else None)


def first_pulse(d: np.ndarray, rate: float, pick: int, noise_s: float = 0.005, search_s: float = 0.03):
    """Sign, peak, area and duration of the first displacement pulse after ``pick``.

    The pulse is the run of one sign around the first sample after the pick whose
    magnitude exceeds three times the RMS of the ``noise_s`` before the pick (the
    largest sample of the search window when none does)."""
    n = len(d)
    if pick < 0 or pick >= n:
        return None
    nb = max(1, int(noise_s * rate))
    noise = d[max(0, pick - nb):pick]
    level = 3.0 * float(np.sqrt(np.mean(noise * noise))) if len(noise) else 0.0
    end = min(n, pick + max(2, int(search_s * rate)))
    seg = np.abs(d[pick:end])
    if len(seg) == 0 or seg.max() == 0:
        return None
    over = np.flatnonzero(seg > level)
    i = pick + (int(over[0]) if len(over) else int(np.argmax(seg)))
    sign = 1 if d[i] > 0 else -1
    a = i
    while a > 0 and np.sign(d[a - 1]) == sign:
        a -= 1
    b = i
    while b + 1 < n and np.sign(d[b + 1]) == sign:
        b += 1
    run = np.abs(d[a:b + 1])
    return sign, float(run.max()), float(run.sum() / rate), float((b - a + 1) / rate)


def brune_fit(amp: np.ndarray, freqs: np.ndarray, fmin: float, fmax: float, n_corners: int = 80):
    """Least-squares fit of ``log A = log plateau - log(1 + (f/fc)^2)`` over the band.

    Corner candidates are log-spaced over the band; for each the best plateau is
    closed-form (mean log residual). Returns (plateau, fc, rms misfit in log10)."""
    band = (freqs >= fmin) & (freqs <= fmax) & (amp > 0)
    if band.sum() < 3:
        return None
    f = freqs[band]
    la = np.log10(amp[band])
    fcs = np.logspace(np.log10(fmin), np.log10(fmax), n_corners)
    shape = np.log10(1.0 + (f[None, :] / fcs[:, None]) ** 2)
    level = (la[None, :] + shape).mean(axis=1)
    resid = la[None, :] - level[:, None] + shape
    mis = np.sqrt((resid * resid).mean(axis=1))
    k = int(np.argmin(mis))
    return float(10 ** level[k]), float(fcs[k]), float(mis[k])


def window_spectrum(chans: np.ndarray, rate: float, start: int, length: int):
    """Vector amplitude spectrum (root sum of channel power spectra) of a
    Hann-tapered window, in units of the samples times seconds."""
    seg = chans[:, max(0, start):max(0, start) + length]
    if seg.shape[1] < 8:
        return None, None
    w = np.hanning(seg.shape[1])
    spec = np.fft.rfft(seg * w, axis=1) / rate
    amp = np.sqrt((np.abs(spec) ** 2).sum(axis=0))
    return amp, np.fft.rfftfreq(seg.shape[1], 1.0 / rate)


def p_radiation(strike, dip, rake, azimuth, takeoff):
    """Far-field P radiation of a double couple (angles in radians; takeoff from
    the downward vertical, azimuth clockwise from north). Broadcasts."""
    d = azimuth - strike
    si, ci = np.sin(takeoff), np.cos(takeoff)
    return (np.cos(rake) * np.sin(dip) * si * si * np.sin(2 * d)
            - np.cos(rake) * np.cos(dip) * np.sin(2 * takeoff) * np.cos(d)
            + np.sin(rake) * np.sin(2 * dip) * (ci * ci - si * si * np.sin(d) ** 2)
            - np.sin(rake) * np.cos(2 * dip) * np.sin(2 * takeoff) * np.sin(d))


# ------------------------------------------------------------ grouped functions

def _aligned(pdf: pd.DataFrame):
    """The group's channels sharing the first channel's length and starting within
    half a sample of it, as a channel x sample matrix (None when unusable)."""
    pdf = pdf.sort_values("channel", kind="mergesort")
    first = pdf.iloc[0]
    n0 = len(first["samples"]) if first["samples"] is not None else 0
    if n0 == 0:
        return None, None
    t0 = pd.Timestamp(first["start_time"]).value
    half_ns = 0.5e9 / float(first["sample_rate"])
    keep = [s is not None and len(s) == n0 and abs(pd.Timestamp(t).value - t0) < half_ns
            for s, t in zip(pdf["samples"], pdf["start_time"])]
    same = pdf[keep]
    return same, np.vstack([np.asarray(s, dtype=float) for s in same["samples"]])


def ground_motion(x: np.ndarray, rate: float, calib: float, motion, resonance, damping, output: str,
                  f_low: float) -> np.ndarray:
    """Counts to ground motion: linear detrend, 5 % Hann taper, response removal,
    then a cosine high-pass from ``f_low / 2`` to ``f_low`` so that integration to
    displacement does not drift."""
    n = len(x)
    i = np.arange(n, dtype=float)
    y = x - np.polyval(np.polyfit(i, x, 1), i) if n > 1 else x - x.mean()
    w = max(1, int(0.05 * n))
    ramp = 0.5 * (1.0 - np.cos(np.pi * np.arange(w) / w))
    y = y.copy()
    y[:w] *= ramp
    y[n - w:] *= ramp[::-1]
    g = _remove_one(y, rate, calib, motion, resonance, damping, output, 60.0)
    spec = np.fft.rfft(g)
    f = np.fft.rfftfreq(n, 1.0 / rate)
    gain = np.clip((f - f_low / 2) / (f_low / 2), 0.0, 1.0)
    gain = 0.5 * (1.0 - np.cos(np.pi * gain))
    return np.fft.irfft(spec * gain, n)


def _measure_group(pdf: pd.DataFrame, window_s: float, spectrum_s: float, f_low: float, fmin: float,
                   fmax_fraction: float) -> pd.DataFrame:
    same, x = _aligned(pdf)
    cols = [c.split(" ")[0] for c in MEASURE_SCHEMA.split(", ")]
    if same is None or np.isnan(x).any():
        return pd.DataFrame(columns=cols)
    row = same.iloc[0]
    rate = float(row["sample_rate"])
    start_us = pd.Timestamp(row["start_time"]).value // 1000
    resp = (row["motion"], row["resonance_hz"], row["damping"])
    disp = np.vstack([ground_motion(x[k], rate, float(c), *resp, "displacement", f_low)
                      for k, c in enumerate(same["calib"])])
    vel = np.vstack([ground_motion(x[k], rate, float(c), *resp, "velocity", f_low)
                     for k, c in enumerate(same["calib"])])
    ray = np.array([row["sx"] - row["ox"], row["sy"] - row["oy"], row["sz"] - row["oz"]], dtype=float)
    dist = float(np.linalg.norm(ray))
    cos = np.array([[c if c is not None else np.nan for c in (a, b, z)]
                    for a, b, z in zip(same["cx"], same["cy"], same["cz"])], dtype=float)
    if dist > 0 and not np.isnan(cos).any():
        radial = (cos @ (ray / dist)) @ disp
    else:
        radial = None
    var = disp.var(axis=1)
    signed = np.sqrt((disp * disp).sum(axis=0)) * np.where(disp[int(np.argmax(var))] < 0, -1.0, 1.0)
    v2 = (vel * vel).sum(axis=0)
    nwin = max(8, int(window_s * rate))
    nspec = max(8, int(spectrum_s * rate))
    out = []
    for arr in row["arrivals"]:
        pick_us = pd.Timestamp(arr["pick_time"]).value // 1000
        pick = int(round((pick_us - start_us) * rate / 1e6))
        if pick < 0 or pick >= x.shape[1]:
            continue
        trace = radial if (arr["phase"] == "P" and radial is not None) else signed
        pulse = first_pulse(trace, rate, pick)
        amp, freqs = window_spectrum(disp, rate, pick - int(0.005 * rate), nspec)
        fit = brune_fit(amp, freqs, fmin, fmax_fraction * rate) if amp is not None else None
        seg = v2[pick:pick + nwin]
        out.append({
            "event_id": row["event_id"], "sensor": row["sensor"], "arrival_id": arr["arrival_id"],
            "phase": arr["phase"], "pick_time": arr["pick_time"], "distance": dist, "n_channels": len(same),
            "polarity": None if pulse is None else pulse[0],
            "peak_displacement": None if pulse is None else pulse[1],
            "pulse_area": None if pulse is None else pulse[2],
            "pulse_duration": None if pulse is None else pulse[3],
            "plateau": None if fit is None else fit[0], "corner_frequency": None if fit is None else fit[1],
            "spectral_misfit": None if fit is None else fit[2],
            "velocity_integral": float(seg.sum() / rate) if len(seg) else None,
        })
    res = pd.DataFrame(out, columns=cols)
    res["polarity"] = res["polarity"].astype("Int32")
    res["n_channels"] = res["n_channels"].astype("Int32")
    return res


def _pick_group(pdf: pd.DataFrame, search_s: float, before_s: float, after_s: float) -> pd.DataFrame:
    same, x = _aligned(pdf)
    cols = [c.split(" ")[0] for c in PICK_SCHEMA.split(", ")]
    if same is None:
        return pd.DataFrame(columns=cols)
    row = same.iloc[0]
    rate = float(row["sample_rate"])
    energy = np.nan_to_num(x, nan=0.0)
    energy = (energy * energy).sum(axis=0)
    start_us = pd.Timestamp(row["start_time"]).value // 1000
    out = []
    centers = {}
    for phase, col in (("P", "p_time"), ("S", "s_time")):
        pred = row[col]
        if pred is not None and not pd.isna(pred):
            centers[phase] = (pred, int(round((pd.Timestamp(pred).value // 1000 - start_us) * rate / 1e6)))
    p_index = None
    for phase in ("P", "S"):
        if phase not in centers:
            continue
        pred, center = centers[phase]
        half, floor = int(search_s * rate), None
        if phase == "S" and p_index is not None and "P" in centers:
            # S - P depends on distance only: centre S on the P pick plus the
            # predicted delay and search within half that delay, after P
            delay = max(1, center - centers["P"][1])
            center = p_index + delay
            half = max(int(0.01 * rate), delay // 2)
            floor = p_index + max(1, delay // 2)
        best = energy_ratio_pick(energy, center, half, max(1, int(before_s * rate)),
                                 max(1, int(after_s * rate)), floor)
        if best is None:
            continue
        if phase == "P":
            p_index = best[0]
        t_us = start_us + int(round(best[0] * 1e6 / rate))
        out.append({"event_id": row["event_id"], "sensor": row["sensor"], "phase": phase, "predicted_time": pred,
                    "pick_time": pd.Timestamp(t_us, unit="us"), "snr_db": best[1]})
    return pd.DataFrame(out, columns=cols)


def _mechanism_group(pdf: pd.DataFrame, step: float) -> pd.DataFrame:
    cols = ["event_id", "strike", "dip", "rake", "n_polarities", "misfits", "misfit_fraction"]
    az = np.radians(pdf["azimuth"].to_numpy(dtype=float))
    to = np.radians(pdf["takeoff_angle"].to_numpy(dtype=float))
    pol = pdf["polarity"].to_numpy(dtype=float)
    strikes = np.arange(0.0, 360.0, step)
    dips = np.arange(step, 90.0 + 1e-9, step)
    rakes = np.arange(-180.0, 180.0, step)
    s, d, r = np.meshgrid(strikes, dips, rakes, indexing="ij")
    s, d, r = s.ravel(), d.ravel(), r.ravel()
    amp = p_radiation(np.radians(s)[:, None], np.radians(d)[:, None], np.radians(r)[:, None],
                      az[None, :], to[None, :])
    mis = (np.sign(amp) != pol[None, :]).sum(axis=1)
    k = int(np.argmin(mis))
    return pd.DataFrame([[pdf["event_id"].iloc[0], float(s[k]), float(d[k]), float(r[k]), len(pol), int(mis[k]),
                          float(mis[k]) / len(pol)]], columns=cols)


# ---------------------------------------------------------------- Spark steps

def sensor_geometry(sensors: DataFrame) -> DataFrame:
    """One row per sensor and real channel with position, response and direction cosines."""
    real = F.filter("channels", lambda c: c["code"].isNotNull())
    s = sensors.select("sensor", "motion", "resonance_hz", "damping", F.col("x").alias("sx"),
                       F.col("y").alias("sy"), F.col("z").alias("sz"),
                       F.size(real).cast("int").alias("n_real"), F.explode(real).alias("_c"))
    return s.select("sensor", "motion", "resonance_hz", "damping", "sx", "sy", "sz", "n_real",
                    F.col("_c.code").alias("channel"), F.col("_c.cx").alias("cx"), F.col("_c.cy").alias("cy"),
                    F.col("_c.cz").alias("cz"))


def measure_arrivals(traces: DataFrame, arrivals: DataFrame, origins: DataFrame, sensors: DataFrame,
                     window_s: float = 0.05, spectrum_s: float = 0.1, f_low: float = 10.0, fmin: float = 20.0,
                     fmax_fraction: float = 0.4) -> DataFrame:
    """One row per arrival with pulse, spectrum and velocity-energy measures.

    ``traces``: channel traces (event_id, sensor, channel, start_time,
    sample_rate, calib, samples) holding the arrivals; ``arrivals``: event_id,
    sensor, arrival_id, phase, pick_time; ``origins``: event_id, ox, oy, oz.
    Energy integrates ``window_s`` of velocity from the pick; spectra use
    ``spectrum_s`` from 5 ms before it, fitted between ``fmin`` and
    ``fmax_fraction`` of the sampling rate after a high-pass at ``f_low``.
    Traces are joined to their sensor's arrivals (at most a few per sensor) and
    grouped by (event, sensor): the join and the grouping share one shuffle.
    """
    per_sensor = arrivals.groupBy("event_id", "sensor").agg(
        F.collect_list(F.struct("arrival_id", "phase", "pick_time")).alias("arrivals"))
    geo = sensor_geometry(sensors)
    t = traces.select("event_id", "sensor", "channel", "start_time", "sample_rate", "calib", "samples") \
        .join(per_sensor, ["event_id", "sensor"]) \
        .join(checked_broadcast(geo), ["sensor", "channel"], "left") \
        .join(origins.select("event_id", "ox", "oy", "oz"), "event_id")
    t = t.where(F.col("sx").isNotNull() & F.col("ox").isNotNull())
    return t.groupBy("event_id", "sensor").applyInPandas(
        lambda pdf: _measure_group(pdf, window_s, spectrum_s, f_low, fmin, fmax_fraction), MEASURE_SCHEMA)


def pick_phases(traces: DataFrame, predicted: DataFrame, search_s: float = 0.5, before_s: float = 0.010,
                after_s: float = 0.015) -> DataFrame:
    """P and S picks per event and sensor near predicted arrival times.

    ``predicted``: event_id, sensor, p_time, s_time. The energy summed over a
    sensor's channels is scanned sample by sample (windowed sums) within
    ``search_s`` of each predicted time."""
    t = traces.select("event_id", "sensor", "channel", "start_time", "sample_rate", "samples") \
        .join(predicted.select("event_id", "sensor", "p_time", "s_time"), ["event_id", "sensor"])
    return t.groupBy("event_id", "sensor").applyInPandas(
        lambda pdf: _pick_group(pdf, search_s, before_s, after_s), PICK_SCHEMA)


def radiated_energy(measures: DataFrame, vp: float, vs: float, rho: float = RHO) -> DataFrame:
    """Per event: median over sensors of each phase's energy, and their sum."""
    v = F.when(F.col("phase") == "P", F.lit(vp)).otherwise(F.lit(vs))
    e = measures.where(F.col("velocity_integral").isNotNull() & (F.col("distance") > 0)) \
        .withColumn("_e", F.lit(4 * math.pi * rho) * v * F.col("distance") ** 2 * F.col("velocity_integral"))
    g = e.groupBy("event_id").agg(
        F.median(F.when(F.col("phase") == "P", F.col("_e"))).alias("energy_p"),
        F.median(F.when(F.col("phase") == "S", F.col("_e"))).alias("energy_s"),
        F.count(F.when(F.col("phase") == "P", 1)).alias("n_p"),
        F.count(F.when(F.col("phase") == "S", 1)).alias("n_s"))
    return g.withColumn("energy", F.coalesce(F.col("energy_p"), F.lit(0.0)) + F.coalesce(F.col("energy_s"), F.lit(0.0)))


def moment_magnitude(measures: DataFrame, domain: str, vp: float, vs: float, rho: float = RHO,
                     min_distance: float = 20.0, triaxial_only: bool = True) -> DataFrame:
    """Per event: median seismic moment over arrivals and the moment magnitude.

    ``domain`` "time" uses the first-pulse area, "frequency" the spectral plateau;
    distances below ``min_distance`` are raised to it."""
    level = {"time": "pulse_area", "frequency": "plateau"}[domain]
    v = F.when(F.col("phase") == "P", F.lit(vp)).otherwise(F.lit(vs))
    rad = F.when(F.col("phase") == "P", F.lit(RADIATION["P"])).otherwise(F.lit(RADIATION["S"]))
    m = measures.where(F.col(level).isNotNull() & (F.col(level) > 0))
    if triaxial_only:
        m = m.where(F.col("n_channels") == 3)
    r = F.greatest(F.col("distance"), F.lit(float(min_distance)))
    m = m.withColumn("_m0", F.lit(4 * math.pi * rho) * v ** 3 * r * F.col(level) / rad)
    g = m.groupBy("event_id").agg(F.count(F.lit(1)).alias("n_measures"), F.median("_m0").alias("seismic_moment"))
    return g.withColumn("moment_magnitude", F.lit(2.0 / 3.0) * (F.log10("seismic_moment") - F.lit(9.1))) \
        .withColumn("domain", F.lit(domain))


def focal_mechanism(polarities: DataFrame, step: float = 10.0, min_polarities: int = 4) -> DataFrame:
    """Per event: strike, dip and rake (degrees) with the fewest P first-motion
    misfits over a grid of ``step`` degrees; ties go to the smallest strike,
    then dip, then rake.

    ``polarities``: event_id, azimuth, takeoff_angle (degrees), polarity (+1/-1).
    One event's polarities (at most one per sensor) form one group."""
    p = polarities.where(F.col("polarity").isNotNull() & F.col("azimuth").isNotNull()
                         & F.col("takeoff_angle").isNotNull())
    counts = p.groupBy("event_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_polarities)
    p = p.join(counts.select("event_id"), "event_id", "left_semi")
    schema = ("event_id string, strike double, dip double, rake double, n_polarities int, misfits int, "
              "misfit_fraction double")
    return p.select("event_id", "azimuth", "takeoff_angle", "polarity").groupBy("event_id").applyInPandas(
        lambda pdf: _mechanism_group(pdf, step), schema)

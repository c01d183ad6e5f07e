"""Waveform operators over trace tables (one row per channel segment).

Samples stay in ``array<double>`` columns. Element-wise work uses Spark's
array functions (``transform``, ``aggregate``, ``filter``), which run in the
JVM; recursions such as STA/LTA run in Arrow batches with NumPy, vectorized
across the traces of a batch and looping only over time.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from minequake.functions.udf import lazy_pandas_udf as pandas_udf, restore_nan

from minequake.functions.time import sample_time

TRACE_KEY = ("event_id", "kind", "sensor", "channel")


def n_samples(samples: Column) -> Column:
    """Sample count as int (0 for a null array)."""
    return F.coalesce(F.size(samples), F.lit(0)).cast("int")


def has_nan(samples: Column) -> Column:
    return F.exists(samples, lambda x: F.isnan(x))


def valid_samples(samples: Column) -> Column:
    """The samples that are not NaN."""
    return F.filter(samples, lambda x: ~F.isnan(x))


@pandas_udf("double")
def _nan_variance(samples: pd.Series) -> pd.Series:
    out = []
    for a in samples:
        v = None if a is None else np.asarray(a, dtype=float)
        v = None if v is None else v[~np.isnan(v)]
        out.append(float(np.mean((v - v.mean()) ** 2)) if v is not None and len(v) else None)
    return pd.Series(out, dtype="float64")


def variance_pop(arr: Column) -> Column:
    """Population variance of the non-NaN samples (null when none)."""
    return _nan_variance(arr)


def drop_blacklisted(traces: DataFrame, blacklist) -> DataFrame:
    """Traces whose sensor is not listed (exact match)."""
    return traces.where(~F.col("sensor").isin(*list(blacklist)))


def drop_dead_traces(traces: DataFrame) -> DataFrame:
    """Traces with no NaN and at least one non-zero sample (empty and null drop)."""
    ok = ~has_nan(F.col("samples")) & F.exists("samples", lambda x: x != 0)
    return traces.where(F.coalesce(ok, F.lit(False)))


def keep_complete(traces: DataFrame, fraction: float = 0.9, durations=None) -> DataFrame:
    """Drop a sensor's traces when its first channel (smallest code) holds fewer than
    ``fraction * duration * rate`` samples.

    The duration is 2 s for ``fixed`` and 20 s for ``context`` traces; for other
    kinds it is the longest trace's length over its rate within the event.
    """
    durations = durations or {"fixed": 2.0, "context": 20.0}
    n = F.size("samples")
    ek = Window.partitionBy("event_id", "kind")
    longest = F.max_by(n / F.col("sample_rate"), n).over(ek)
    dur = F.lit(None).cast("double")
    for kind, seconds in durations.items():
        dur = F.when(F.col("kind") == kind, F.lit(float(seconds))).otherwise(dur)
    dur = F.coalesce(dur, longest)
    sk = Window.partitionBy("event_id", "kind", "sensor")
    first = F.min_by(F.struct(n.alias("n"), F.col("sample_rate").alias("r")), F.col("channel")).over(sk)
    t = traces.withColumn("_dur", dur).withColumn("_first", first)
    keep = F.col("_first.n") >= F.lit(fraction) * F.col("_dur") * F.col("_first.r")
    return t.where(keep).drop("_dur", "_first")


def keep_longest(traces: DataFrame) -> DataFrame:
    """Traces as long as the longest of their event and kind."""
    w = Window.partitionBy("event_id", "kind")
    t = traces.withColumn("_longest", F.max(F.size("samples")).over(w))
    return t.where(F.size("samples") == F.col("_longest")).drop("_longest")


def fill_nan(samples: Column) -> Column:
    """NaN samples become 0."""
    return F.transform(samples, lambda x: F.nanvl(x, F.lit(0.0)))


def nan_count(samples: Column) -> Column:
    return F.coalesce(F.size(F.filter(samples, lambda x: F.isnan(x))), F.lit(0)).cast("int")


def relabel_traces(traces: DataFrame, network: str, overrides: dict) -> DataFrame:
    """Set the network; rows of a listed sensor's first channel (smallest code per
    event, kind and sensor) take the override channel name."""
    w = Window.partitionBy("event_id", "kind", "sensor")
    first = F.min("channel").over(w)
    mapping = F.create_map(*[x for k, v in overrides.items() for x in (F.lit(k), F.lit(v))]) \
        if overrides else None
    new = F.col("channel")
    if mapping is not None:
        new = F.when((F.col("channel") == first) & F.col("sensor").isin(*overrides.keys()),
                     mapping[F.col("sensor")]).otherwise(F.col("channel"))
    return traces.withColumn("old_channel", F.col("channel")).withColumn("network", F.lit(network)) \
        .withColumn("channel", new)


def peak_index(samples: Column) -> Column:
    """0-based index of the largest absolute sample, NaN ignored, first on a tie;
    null when no valid sample."""
    absval = F.transform(samples, lambda x: F.abs(x))
    peak = F.array_max(F.filter(absval, lambda x: ~F.isnan(x)))
    return F.when(peak.isNotNull(), F.array_position(absval, peak) - 1)


def earliest_peak(traces: DataFrame, kind: str = "fixed") -> DataFrame:
    """Per event, the earliest absolute-peak time over its traces and that trace's sensor."""
    t = traces.where(F.col("kind") == kind).withColumn("_i", peak_index(F.col("samples"))) \
        .where(F.col("_i").isNotNull())
    t = t.withColumn("peak_time", sample_time(F.col("start_time"), F.col("_i"), F.col("sample_rate")))
    best = t.groupBy("event_id").agg(F.min_by(F.struct("peak_time", "sensor"),
                                              F.struct("peak_time", "sensor", "channel")).alias("_b"))
    return best.select("event_id", "_b.peak_time", "_b.sensor")


def trace_variance(traces: DataFrame) -> DataFrame:
    """Adds ``variance``: population variance of the non-NaN samples (null if none)."""
    return traces.withColumn("variance", variance_pop(valid_samples(F.col("samples"))))


def dominant_component(traces: DataFrame, kind: str = "fixed") -> DataFrame:
    """Per event and sensor, the channel of greatest variance (ties: smallest code)."""
    t = trace_variance(traces.where(F.col("kind") == kind)
                       .dropDuplicates(["event_id", "kind", "sensor", "channel"]))
    t = t.where(F.col("variance").isNotNull())
    best = t.groupBy("event_id", "sensor").agg(F.min_by(
        F.struct("channel", "variance"), F.struct((-F.col("variance")).alias("v"), "channel")).alias("_b"))
    return best.select("event_id", "sensor", "_b.channel", "_b.variance")


def _detrend_one(a, kind: str):
    if a is None:
        return None
    x = np.asarray(a, dtype=float)
    n = len(x)
    if n == 0 or np.isnan(x).any():
        return x
    if kind == "linear" and n > 1:
        i = np.arange(n, dtype=float)
        mi = (n - 1) / 2.0
        b = np.dot(i - mi, x) / (n * (n * n - 1) / 12.0)
        return x - (x.mean() - b * mi + b * i)
    return x - x.mean()


@pandas_udf("array<double>")
def _detrend_udf(samples: pd.Series, kind: pd.Series) -> pd.Series:
    return pd.Series([_detrend_one(a, k) for a, k in zip(samples, kind)])


def detrend(samples: Column, kind: str = "linear") -> Column:
    """Remove the mean (``demean``) or the least-squares line over sample index
    (``linear``). Traces with NaN are returned unchanged."""
    if kind not in ("linear", "demean", "constant"):
        raise ValueError("kind must be 'linear' or 'demean'")
    return _detrend_udf(samples, F.lit(kind))


def _taper_one(a, rate, fraction, seconds):
    if a is None:
        return None
    x = np.asarray(a, dtype=float).copy()
    n = len(x)
    w = int(min(np.floor(fraction * n), np.floor(seconds * rate)))
    if w <= 0:
        return x
    ramp = 0.5 * (1.0 - np.cos(np.pi * np.arange(w) / w))
    x[:w] *= ramp
    x[n - w:] *= ramp[::-1]
    return x


@pandas_udf("array<double>")
def _taper_udf(samples: pd.Series, rate: pd.Series, fraction: pd.Series, seconds: pd.Series) -> pd.Series:
    return pd.Series([_taper_one(a, r, f, s) for a, r, f, s in zip(samples, rate, fraction, seconds)])


def taper(samples: Column, rate: Column, max_fraction: float = 0.01,
          max_seconds: float = 0.01) -> Column:
    """Hann ramps of ``w = min(floor(fraction * n), floor(seconds * rate))`` samples
    on both ends (factor ``0.5 (1 - cos(pi i / w))``); ``w = 0`` leaves the trace."""
    return _taper_udf(samples, rate, F.lit(float(max_fraction)), F.lit(float(max_seconds)))


MAX_CHANNEL_DELAY = pd.Timedelta(milliseconds=1)
"""How much later than the first channel another channel of a sensor may start."""


def _composite_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("channel", kind="mergesort")
    first = pdf.iloc[0]
    sizes = pdf["samples"].map(lambda s: -1 if s is None else len(s))
    n0 = sizes.max()
    if n0 < 0:
        return pdf.iloc[0:0][["event_id", "kind", "sensor", "start_time"]].assign(n_channels=[], samples=[])
    same = pdf[sizes == n0]
    start = same["start_time"].min()
    same = same[same["start_time"] <= start + MAX_CHANNEL_DELAY]
    x = np.vstack([np.asarray(s, dtype=float) for s in same["samples"]]) if n0 > 0 \
        else np.zeros((len(same), 0))
    var = []
    for row in x:
        v = row[~np.isnan(row)]
        var.append(np.mean((v - v.mean()) ** 2) if len(v) else -np.inf)
    dom = int(np.argmax(var))
    sign = np.where(x[dom] < 0, -1.0, 1.0)
    comp = np.sqrt((x * x).sum(axis=0)) * sign
    return pd.DataFrame({"event_id": [first["event_id"]], "kind": [first["kind"]], "sensor": [first["sensor"]],
                         "start_time": [start], "n_channels": [len(same)], "samples": [comp]})


def composite(traces: DataFrame, encode=None, encoded: str = "array<double>") -> DataFrame:
    """One composite trace per event, kind and sensor: root sum of squares of the
    channels, signed like the channel of greatest variance (ties: smallest code;
    zero counts +). The longest channels take part that start within a
    millisecond of the earliest of them; NaN in any gives NaN.

    A group holds one sensor's channels (at most three rows), so the grouped
    NumPy step is bounded. ``encode`` turns each composite's samples into a value
    of type ``encoded`` in that step, without a second Python worker per task.
    """
    t = traces.select("event_id", "kind", "sensor", "channel", "start_time", "samples")
    schema = f"event_id string, kind string, sensor string, start_time timestamp, n_channels int, samples {encoded}"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = _composite_group(pdf)
        return out if encode is None else out.assign(samples=[encode(a) for a in out["samples"]])

    out = t.groupBy("event_id", "kind", "sensor").applyInPandas(run, schema)
    return out.withColumn("samples", restore_nan("samples")) if encoded == "array<double>" else out


def exponential_average(x: np.ndarray, alpha: np.ndarray) -> np.ndarray:
    """Row-wise ``s_j = s_{j-1} + alpha (x_j - s_{j-1})`` from ``s_{-1} = 0``.

    Within a block of ``m`` samples ``s_j = r^j (s_0 + alpha sum_i x_i r^-i)``
    with ``r = 1 - alpha``, so each block is one cumulative sum. Blocks are
    short enough that ``r^-m`` stays below about e^4, which keeps the rounding
    error near that of the sample-by-sample recursion."""
    rows, n = x.shape
    out = np.empty_like(x, dtype=float)
    if n == 0:
        return out
    r = 1.0 - alpha
    block = int(max(8, min(256, 4.0 / max(float(alpha.max()), 1e-12))))
    k = np.arange(1, block + 1, dtype=float)
    s = np.zeros(rows)
    for b0 in range(0, n, block):
        blk = x[:, b0:b0 + block]
        m = blk.shape[1]
        rp = r[:, None] ** k[None, :m]
        vals = rp * (s[:, None] + np.cumsum(alpha[:, None] * blk / rp, axis=1))
        out[:, b0:b0 + m] = vals
        s = vals[:, -1]
    return out


PADDED_SAMPLES = 1 << 19
"""Samples, padding included, of the traces whose ratios are computed together."""


def _similar_lengths(lengths: np.ndarray) -> list[np.ndarray]:
    """Positions of traces in groups of at most ``PADDED_SAMPLES`` once padded to their group's longest."""
    groups, start = [], 0
    order = np.argsort(lengths, kind="stable")
    for end, n in enumerate(lengths[order]):
        if end > start and (end - start + 1) * n > PADDED_SAMPLES:
            groups.append(order[start:end])
            start = end
    return [*groups, order[start:]] if len(order) else groups


def _sta_lta_batch(arrays: pd.Series, ns_arr: np.ndarray, nl_arr: np.ndarray) -> list:
    """Recursive STA/LTA for a batch of traces, vectorized across traces of
    similar length and in short blocks over time. Traces containing NaN (or
    null) give None."""
    out = [None] * len(arrays)
    rows = np.array([i for i, a in enumerate(arrays) if a is not None and len(a) > 0
                     and not np.isnan(np.asarray(a, dtype=float)).any()], dtype=np.int64)
    lengths = np.array([len(arrays.iloc[i]) for i in rows], dtype=np.int64)
    for group in _similar_lengths(lengths):
        for i, ratio in zip(rows[group], _sta_lta_rows([arrays.iloc[i] for i in rows[group]], ns_arr[rows[group]], nl_arr[rows[group]])):
            out[i] = ratio
    return out


def _sta_lta_rows(traces: list, ns: np.ndarray, nl: np.ndarray) -> list[np.ndarray]:
    """Recursive STA/LTA of traces without NaN, padded to the longest."""
    sq = np.zeros((len(traces), max(map(len, traces))))
    for row, x in zip(sq, traces):
        row[:len(x)] = np.square(np.asarray(x, dtype=float))
    # the recursion starts from the second sample with both averages at 0
    s = exponential_average(sq[:, 1:], 1.0 / np.maximum(ns.astype(float), 1.0))
    lt = exponential_average(sq[:, 1:], 1.0 / np.maximum(nl.astype(float), 1.0))
    ratio = np.zeros_like(sq)
    np.divide(s, lt, out=ratio[:, 1:], where=lt != 0)
    out = []
    for r, x, n in zip(ratio, traces, nl):
        r = r[:len(x)].copy()
        r[:int(n)] = 0.0
        out.append(r)
    return out


@pandas_udf("array<double>")
def sta_lta_udf(samples: pd.Series, ns: pd.Series, nl: pd.Series) -> pd.Series:
    return pd.Series(_sta_lta_batch(samples, ns.to_numpy(), nl.to_numpy()))


def _window_samples(rate: Column, *seconds: float) -> list[Column]:
    return [F.floor(F.lit(s) * rate).cast("int") for s in seconds]


def sta_lta(samples: Column, rate: Column, sta: float = 0.01, lta: float = 0.1) -> Column:
    """Recursive STA/LTA ratio with ``ns = int(sta * rate)``, ``nl = int(lta * rate)``;
    the first ``nl`` values are 0; traces with NaN give null."""
    return sta_lta_udf(samples, *_window_samples(rate, sta, lta))


def onsets(ratio: np.ndarray, on: float, off: float) -> list[tuple[int, int]]:
    """Trigger intervals: open at the first index above ``on``, close at the last
    index of the run staying above ``off``; the next can open only after."""
    r = np.asarray(ratio, dtype=float)
    above_on = np.flatnonzero(r > on)
    not_off = np.flatnonzero(~(r > off))
    res, pos = [], 0
    while True:
        k = np.searchsorted(above_on, pos)
        if k >= len(above_on):
            break
        s = int(above_on[k])
        j = np.searchsorted(not_off, s)
        e = int(not_off[j] - 1) if j < len(not_off) else len(r) - 1
        res.append((s, e))
        pos = e + 1
    return res


INTERVALS = "array<struct<n:int,on_index:int,off_index:int>>"


@pandas_udf(INTERVALS)
def onsets_udf(ratio: pd.Series, on: pd.Series, off: pd.Series) -> pd.Series:
    out = []
    for r, a, b in zip(ratio, on, off):
        if r is None:
            out.append([])
            continue
        out.append([{"n": k + 1, "on_index": s, "off_index": e}
                    for k, (s, e) in enumerate(onsets(r, a, b))])
    return pd.Series(out)


@pandas_udf(INTERVALS)
def _sta_lta_onsets_udf(samples: pd.Series, ns: pd.Series, nl: pd.Series, on: pd.Series, off: pd.Series) -> pd.Series:
    return onsets_udf.func(pd.Series(_sta_lta_batch(samples, ns.to_numpy(), nl.to_numpy())), on, off)


def sta_lta_intervals(traces: DataFrame, samples: Column, sta: float = 0.01, lta: float = 0.1, on: float = 5.0,
                      off: float = 3.0) -> DataFrame:
    """The :func:`trigger_intervals` of the :func:`sta_lta` ratio of ``samples``, found in one Python step."""
    windows = _window_samples(F.col("sample_rate"), sta, lta)
    return _interval_rows(traces, _sta_lta_onsets_udf(samples, *windows, F.lit(on), F.lit(off)))


def trigger_intervals(traces: DataFrame, ratio_col: str = "ratio", on: float = 5.0,
                      off: float = 3.0) -> DataFrame:
    """One row per on/off interval of a ratio trace, numbered from 1 per trace."""
    return _interval_rows(traces, onsets_udf(F.col(ratio_col), F.lit(on), F.lit(off)))


def _interval_rows(traces: DataFrame, intervals: Column) -> DataFrame:
    t = traces.withColumn("_iv", F.explode(intervals))
    return t.withColumn("n", F.col("_iv.n")) \
        .withColumn("on_time", sample_time(F.col("start_time"), F.col("_iv.on_index"), F.col("sample_rate"))) \
        .withColumn("off_time", sample_time(F.col("start_time"), F.col("_iv.off_index"), F.col("sample_rate"))) \
        .drop("_iv")


def trim(samples: Column, start: Column, rate: Column, lo: Column, hi: Column,
         pad: bool = False) -> Column:
    """Cut a trace to ``[lo, hi]`` by nearest sample at each end (a half-way start
    rounds to the earlier index, a half-way end to the later), optionally
    zero-padded to the whole range. Returns ``struct(start_time, samples)``."""
    n = F.size(samples)
    vs = (F.unix_micros(lo) - F.unix_micros(start)).cast("double") * rate / F.lit(1e6)
    ve = (F.unix_micros(hi) - F.unix_micros(start)).cast("double") * rate / F.lit(1e6)
    i0 = F.ceil(vs - F.lit(0.5)).cast("int")
    i1 = F.floor(ve + F.lit(0.5)).cast("int")
    if pad:
        # zeros before the trace, the overlapping slice, zeros after it: linear
        # in the output length, with no per-index lookups into the array
        a = F.greatest(i0, F.lit(0))
        b = F.least(i1, n - 1)
        lead = F.greatest(F.least(i1, F.lit(-1)) - i0 + 1, F.lit(0))
        trail = F.greatest(i1 - F.greatest(i0, n) + 1, F.lit(0))
        mid = F.when(b >= a, F.slice(samples, a + 1, b - a + 1)).otherwise(F.array().cast("array<double>"))
        vals = F.when(i1 >= i0, F.concat(F.array_repeat(F.lit(0.0), lead), mid,
                                         F.array_repeat(F.lit(0.0), trail))) \
            .otherwise(F.array().cast("array<double>"))
        first = i0
    else:
        a = F.greatest(i0, F.lit(0))
        b = F.least(i1, n - 1)
        vals = F.when(b >= a, F.slice(samples, a + 1, b - a + 1)).otherwise(F.array().cast("array<double>"))
        first = a
    return F.struct(sample_time(start, first, rate).alias("start_time"), vals.alias("samples"))

"""Network detection from per-sensor triggers: coincidence counts, greedy
association, interval chains and chatter rates.

All of them need "what happened in the next second" across every sensor. They
cut time into buckets with a small halo (see :mod:`minequake.operators.timejoin`)
so every window is evaluated inside one bucket, never by a global sort.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minequake.operators.timejoin import island_ids, with_halo

DETECTION_BAND = "15Hz-hp"


def unique_onsets(triggers: DataFrame, band: str | None = DETECTION_BAND) -> DataFrame:
    """Distinct (sensor, on_time) of one band; repeats count once."""
    t = triggers if band is None else triggers.where(F.col("band") == band)
    return t.where(F.col("on_time").isNotNull()).select("sensor", "on_time").distinct()


def count_coincident(onsets: DataFrame, window: float = 1.0, bucket_s: float = 600.0) -> DataFrame:
    """For each onset, the number of distinct sensors with an onset in ``[t, t + window)``.

    Onsets in the first ``window`` of a bucket are copied into the previous
    bucket as look-ahead rows, then a range frame per bucket counts sensors.
    """
    h = with_halo(onsets, "on_time", max(bucket_s, window), 0.0, window)
    w = Window.partitionBy("_bucket").orderBy(F.unix_micros("on_time")) \
        .rangeBetween(0, int(round(window * 1e6)) - 1)
    out = h.withColumn("n_sensors", F.size(F.collect_set("sensor").over(w)).cast("bigint"))
    return out.where("_own").select("sensor", "on_time", "n_sensors")


def _greedy(pdf: pd.DataFrame, min_sensors: int, window_us: int, before_us: int, after_us: int,
            ) -> pd.DataFrame:
    """The greedy loop on one island: recount candidates, emit the best, clear its
    neighbourhood, repeat while the best support exceeds ``min_sensors``."""
    pdf = pdf.sort_values(["t", "sensor"], kind="mergesort").reset_index(drop=True)
    t = pdf["t"].to_numpy(dtype=np.int64)
    codes, sensor_ids = np.unique(pdf["sensor"].to_numpy(dtype=object).astype(str), return_inverse=True)
    cand = pdf["cand"].to_numpy(dtype=bool)
    alive = np.ones(len(t), dtype=bool)
    out_t, out_s = [], []
    while True:
        idx = np.flatnonzero(alive & cand)
        if len(idx) == 0:
            break
        lo = np.searchsorted(t, t[idx], side="left")
        hi = np.searchsorted(t, t[idx] + window_us, side="left")
        supports = np.empty(len(idx), dtype=np.int64)
        for k, (a, b) in enumerate(zip(lo, hi)):
            m = alive[a:b]
            supports[k] = len(np.unique(sensor_ids[a:b][m]))
        best = supports.max()
        if best <= min_sensors:
            break
        pick = idx[np.flatnonzero(supports == best)[0]]
        te = t[pick]
        out_t.append(te)
        out_s.append(best)
        a = np.searchsorted(t, te - before_us, side="left")
        b = np.searchsorted(t, te + after_us, side="right")
        alive[a:b] = False
    return pd.DataFrame({"t": np.array(out_t, dtype=np.int64), "support": np.array(out_s, dtype=np.int64)})


def associate(onsets: DataFrame, min_sensors: int = 10, window: float = 1.0, before: float = 0.5,
              after: float = 1.5, bucket_s: float = 600.0) -> DataFrame:
    """Greedy network detections, ``detection_time`` and ``support``; see :func:`associate_islands`."""
    return associate_islands(onsets, min_sensors, window, before, after, bucket_s).select("detection_time", "support")


def associate_islands(onsets: DataFrame, min_sensors: int = 10, window: float = 1.0, before: float = 0.5,
                      after: float = 1.5, bucket_s: float = 600.0) -> DataFrame:
    """Greedy network detection, exactly as the sequential loop but split into islands.

    Supports only fall, so only onsets whose first count exceeds
    ``min_sensors`` can ever be emitted (candidates). Candidates more than
    ``max(after, before + window)`` apart cannot affect each other, so the
    candidates are cut into islands at such gaps; each island, with the onsets
    in ``[first, last + window)``, runs the loop independently in
    ``applyInPandas``. Ties go to the earliest onset, then the smallest sensor.
    Each detection comes with the first and last candidate time of its island.
    """
    counted = count_coincident(onsets, window, bucket_s)
    cand = counted.where(F.col("n_sensors") > min_sensors).select("on_time")
    reach = max(after, before + window)
    cand = cand.withColumn("_reach", F.col("on_time") + F.expr(f"make_dt_interval(0,0,0,{reach})"))
    isl = island_ids(cand, "on_time", lambda t, prior: prior.isNull() | (t > prior), bucket_s, "_reach")
    spans = isl.groupBy("island").agg(F.min("on_time").alias("_first"), F.max("on_time").alias("_last"))
    width = int(bucket_s * 1e6)
    spans = spans.withColumn("_hi", F.col("_last") + F.expr(f"make_dt_interval(0,0,0,{window})")) \
        .withColumn("_bucket", F.explode(F.sequence(
            F.floor(F.unix_micros("_first") / width).cast("bigint"),
            F.floor(F.unix_micros("_hi") / width).cast("bigint"))))
    on = onsets.withColumn("_bucket", F.floor(F.unix_micros("on_time") / width).cast("bigint"))
    members = on.join(spans, "_bucket").where((F.col("on_time") >= F.col("_first"))
                                              & (F.col("on_time") < F.col("_hi")))
    members = members.join(counted.select("sensor", "on_time", "n_sensors"), ["sensor", "on_time"])
    members = members.select("island", "sensor", F.unix_micros("on_time").alias("t"),
                             (F.col("n_sensors") > min_sensors).alias("cand"))
    w_us, b_us, a_us = int(round(window * 1e6)), int(round(before * 1e6)), int(round(after * 1e6))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        candidates = pdf["t"][pdf["cand"]]
        return _greedy(pdf, min_sensors, w_us, b_us, a_us).assign(first=candidates.min(), last=candidates.max())

    det = members.groupBy("island").applyInPandas(run, "t long, support long, first long, last long")
    return det.select(F.timestamp_micros("t").alias("detection_time"), "support",
                      F.timestamp_micros("first").alias("island_start"), F.timestamp_micros("last").alias("island_end"))


def coincidence_triggers(triggers: DataFrame, min_count: int = 5, max_length: float = 3.0,
                         band: str | None = DETECTION_BAND, bucket_s: float = 600.0) -> DataFrame:
    """Chains of overlapping trigger intervals covering at least ``min_count`` sensors.

    Sorted by onset, a chain continues while the next onset is at or before the
    greatest off time so far. Triggers longer than ``max_length`` are dropped.
    """
    t = triggers if band is None else triggers.where(F.col("band") == band)
    t = t.where(F.col("on_time").isNotNull() & F.col("off_time").isNotNull()).distinct()
    t = t.where(F.unix_micros("off_time") - F.unix_micros("on_time") <= int(round(max_length * 1e6)))
    isl = island_ids(t, "on_time", lambda s, prior: prior.isNull() | (s > prior), bucket_s, "off_time")
    chains = isl.groupBy("island").agg(F.min("on_time").alias("start_time"), F.max("off_time").alias("end_time"),
                                       F.countDistinct("sensor").alias("n_sensors"),
                                       F.count(F.lit(1)).alias("n_triggers"))
    return chains.where(F.col("n_sensors") >= min_count).select("start_time", "end_time", "n_sensors",
                                                                "n_triggers")


def trigger_rates(triggers: DataFrame, factor: float = 5.0) -> DataFrame:
    """Hourly trigger counts per sensor and band, with the network median of the
    band and hour and a chatter flag (count above ``factor`` times the median)."""
    t = triggers.distinct().withColumn("hour", F.date_trunc("hour", "on_time"))
    counts = t.groupBy("sensor", "band", "hour").agg(F.count(F.lit(1)).alias("n_triggers"))
    med = counts.groupBy("band", "hour").agg(F.median("n_triggers").alias("network_median"))
    out = counts.join(med, ["band", "hour"])
    return out.select("sensor", "band", "hour", "n_triggers", F.col("network_median").cast("double"),
                      (F.col("n_triggers") > F.lit(factor) * F.col("network_median")).alias("chatter"))

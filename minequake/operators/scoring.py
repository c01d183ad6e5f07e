"""Event classification with a caller-supplied model.

Features come from three places, all computed with Spark's array functions:
the event summary (magnitude, depth, location uncertainty, arrival count, local
hour), the two-second waveforms (per sensor peak, energy and
rate of extrema, then their maximum and median over the event's sensors) and the context
trace (share of its energy within one second of the event time). The model is
either a fitted Spark ML model whose ``probability`` column is read, or a
Python function from a pandas frame of features to one probability column per
label, applied batch by batch with ``mapInPandas``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minequake import SITE_TZ

FEATURES = ("magnitude", "depth", "uncertainty", "n_arrivals", "local_hour", "log_peak_max", "log_peak_median",
            "log_energy_max", "log_energy_median", "zero_cross_rate", "n_sensors", "context_energy_share")


def _trace_stats(traces: DataFrame) -> DataFrame:
    """Per trace: peak and energy about the mean, and the rate of extrema.

    Every array pass is linear: sums come from one ``aggregate`` and no lambda
    refers to a value computed from the whole array."""
    x = F.filter("samples", lambda v: ~F.isnan(v))
    n = F.size(x)
    sums = F.aggregate(x, F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("q")),
                       lambda a, v: F.struct((a["s"] + v).alias("s"), (a["q"] + v * v).alias("q")))
    t = traces.where(F.size("samples") > 2).select("event_id", "sensor", "calib", "sample_rate",
                                                   x.alias("_x"), n.alias("_n"), sums.alias("_sum"))
    mean = F.col("_sum.s") / F.col("_n")
    energy = F.greatest(F.col("_sum.q") / F.col("_n") - mean * mean, F.lit(0.0))
    peak = F.greatest(F.array_max("_x") - mean, mean - F.array_min("_x"))
    m = F.col("_n")
    triples = F.arrays_zip(F.slice("_x", 1, m - 2).alias("a"), F.slice("_x", 2, m - 2).alias("b"),
                           F.slice("_x", 3, m - 2).alias("c"))
    extrema = F.size(F.filter(triples, lambda p: (p["b"] - p["a"]) * (p["c"] - p["b"]) < 0))
    return t.where(F.col("_n") > 2).select(
        "event_id", "sensor", (peak * F.col("calib")).alias("peak"),
        (energy * F.col("calib") * F.col("calib")).alias("energy"),
        (extrema * F.col("sample_rate") / F.col("_n")).alias("zcr"))


def event_features(events: DataFrame, fixed: DataFrame, context: DataFrame, tz: str = SITE_TZ) -> DataFrame:
    """One row per event with the columns of ``FEATURES`` (nulls as 0).

    ``events``: event_id, time_utc, magnitude, z, uncertainty, n_arrivals;
    ``fixed``/``context``: trace rows (event_id, sensor, start_time,
    sample_rate, calib, samples)."""
    st = _trace_stats(fixed)
    per_sensor = st.groupBy("event_id", "sensor").agg(F.max("peak").alias("peak"), F.sum("energy").alias("energy"),
                                                      F.avg("zcr").alias("zcr"))
    w = per_sensor.groupBy("event_id").agg(
        F.log10(F.max("peak") + 1e-12).alias("log_peak_max"), F.log10(F.median("peak") + 1e-12).alias("log_peak_median"),
        F.log10(F.max("energy") + 1e-24).alias("log_energy_max"),
        F.log10(F.median("energy") + 1e-24).alias("log_energy_median"),
        F.median("zcr").alias("zero_cross_rate"), F.count(F.lit(1)).alias("n_sensors"))
    c = context.join(events.select("event_id", "time_utc"), "event_id")
    offset = (F.unix_micros("time_utc") - F.unix_micros("start_time")) * F.col("sample_rate") / 1e6
    lo = F.greatest(F.lit(1), (offset - F.col("sample_rate") + 1).cast("int"))
    span = (F.col("sample_rate") * 2).cast("int")
    sq = F.transform(F.filter("samples", lambda v: ~F.isnan(v)), lambda v: v * v)
    near = F.aggregate(F.slice(sq, lo, span), F.lit(0.0), lambda a, v: a + v)
    total = F.aggregate(sq, F.lit(0.0), lambda a, v: a + v)
    ctx = c.select("event_id", near.alias("_near"), total.alias("_total")).groupBy("event_id").agg(
        (F.sum("_near") / F.sum("_total")).alias("context_energy_share"))
    e = events.select("event_id", "magnitude", (-F.col("z")).alias("depth"), "uncertainty", "n_arrivals",
                      F.hour(F.from_utc_timestamp("time_utc", tz)).alias("local_hour"))
    out = e.join(w, "event_id", "left").join(ctx, "event_id", "left")
    return out.select("event_id", *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES])


def score_with_function(features: DataFrame, predict, labels: list[str]) -> DataFrame:
    """Class probabilities from ``predict(pandas features) -> (n, len(labels))``,
    run over Arrow batches; returns event_id and a label-to-probability map."""
    labels = list(labels)

    def run(batches):
        for pdf in batches:
            p = np.asarray(predict(pdf[list(FEATURES)]), dtype=float)
            yield pd.DataFrame({"event_id": pdf["event_id"],
                                "class_scores": [dict(zip(labels, row)) for row in p.tolist()]})

    return features.mapInPandas(run, "event_id string, class_scores map<string,double>")


def score_with_model(features: DataFrame, model, labels: list[str]) -> DataFrame:
    """Class probabilities from a fitted Spark ML model over a ``features``
    vector column; ``labels[i]`` names probability ``i``."""
    from pyspark.ml.functions import vector_to_array
    p = model.transform(features).select("event_id", vector_to_array("probability").alias("_p"))
    pairs = F.arrays_zip(F.array(*[F.lit(label) for label in labels]).alias("k"), F.col("_p").alias("v"))
    return p.select("event_id", F.map_from_entries(pairs).alias("class_scores"))


def linear_scores(events: DataFrame, traces: DataFrame, weights: DataFrame) -> DataFrame:
    """Class probabilities from a table of weights, one per ``label`` and ``feature``.

    Features are ``magnitude``, ``depth_km``, the logarithm of the largest calibrated amplitude in the two-second
    (``log_peak``) and the context traces (``log_context``), and ``bias``, which is 1. What an event lacks counts as 0,
    as does a missing weight; the softmax of the weighted sums gives the probabilities.
    """
    peak = F.array_max(F.transform(F.filter("samples", lambda v: ~F.isnan(v)), F.abs)) * F.col("calib")
    peaks = traces.select("event_id", "kind", peak.alias("peak")).where("peak > 0").groupBy("event_id").agg(
        *(F.log10(F.max(F.when(F.col("kind") == kind, F.col("peak")))).alias(name)
          for kind, name in (("fixed", "log_peak"), ("context", "log_context"))))
    known = events.select("event_id", "magnitude", (-F.col("z") / 1000).alias("depth_km")).join(peaks, "event_id", "left")
    names = ("magnitude", "depth_km", "log_peak", "log_context")
    features = known.withColumn("bias", F.lit(1.0)).select("event_id", F.explode(F.array(*(
        F.struct(F.lit(n).alias("feature"), F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias("value")) for n in (*names, "bias")))).alias("f"))
    # The classes times the features: a table of settings.
    sums = features.select("event_id", "f.*").join(F.broadcast(weights), "feature").groupBy("event_id", "label").agg(
        F.sum(F.col("value") * F.col("weight")).alias("score"))
    scores = sums.groupBy("event_id").agg(F.max("score").alias("top"), F.collect_list(F.struct("label", "score")).alias("scores"))
    raised = F.transform("scores", lambda s: F.struct(s["label"].alias("key"), F.exp(s["score"] - F.col("top")).alias("value")))
    total = F.aggregate("raised", F.lit(0.0), lambda a, s: a + s["value"])
    return scores.select("event_id", raised.alias("raised")).withColumn("total", total).select(
        "event_id", F.map_from_entries(F.transform("raised", lambda s: F.struct(s["key"], s["value"] / F.col("total")))).alias("class_scores"))


def with_top_class(scores: DataFrame) -> DataFrame:
    """Adds the best label and its probability (ties: the greatest label)."""
    best = F.array_max(F.transform(F.map_entries("class_scores"),
                                   lambda e: F.struct(e["value"].alias("p"), e["key"].alias("label"))))
    return scores.withColumn("top_class", best["label"]).withColumn("top_score", best["p"])

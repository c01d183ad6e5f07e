"""Catalog upkeep: scans, histograms, requeues, reconciliation and comparisons.

The local catalog holds one flat row per event. These operators select from
it, compare it with the upstream feed, and describe how it changes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minequake import SITE_TZ
from minequake.functions.time import seconds_between, to_local
from minequake.operators.events import flatten_events
from minequake.operators.timejoin import bucket_band_join, nearest_in_time, nearest_one


def accepted_seismic(catalog: DataFrame) -> DataFrame:
    """Accepted events of type ``seismic event``."""
    return catalog.where((F.col("status") == "accepted") & (F.col("event_type") == "seismic event"))


def scan_catalog(catalog: DataFrame, start=None, end=None, event_type=None, statuses=None,
                 mode=None) -> DataFrame:
    """Events in ``[start, end]`` with an optional type, status list and mode.

    A null bound or filter is open; a row with a null in a filtered column
    drops out. The predicates reach the Parquet scan.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("time_utc") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("time_utc") <= F.lit(end).cast("timestamp"))
    if event_type is not None:
        cond = cond & (F.col("event_type") == event_type)
    if statuses is not None:
        cond = cond & F.col("status").isin(*statuses)
    if mode is not None:
        cond = cond & (F.col("evaluation_mode") == mode)
    return catalog.where(cond)


MAGNITUDE_CLASSES = (("below_minus1", None, -1.0), ("minus1_to_0", -1.0, 0.0),
                     ("zero_to_1", 0.0, 1.0), ("one_and_up", 1.0, None))
"""Histogram classes as (name, lower bound inclusive, upper bound exclusive)."""


def bin_start(local_day, bin: str):
    """First day of the day, Sunday-started week or calendar month of a local date."""
    if bin == "d":
        return local_day
    if bin == "w":
        return F.date_sub(local_day, F.dayofweek(local_day) - 1)
    if bin == "m":
        return F.trunc(local_day, "month")
    raise ValueError("bin must be 'd', 'w' or 'm'")


def magnitude_histogram(catalog: DataFrame, bin: str = "d", tz: str = SITE_TZ) -> DataFrame:
    """Accepted seismic events per local day, week or month in four magnitude classes.

    Bins run from the first occupied one to the last; empty bins count zero.
    The calendar is generated from the two ends, so it is as long as the span
    and never collected.
    """
    ev = accepted_seismic(catalog).where(F.col("magnitude").isNotNull())
    ev = ev.withColumn("bin_start", bin_start(F.to_date(to_local(F.col("time_utc"), tz)), bin))
    aggs = []
    for name, lo, hi in MAGNITUDE_CLASSES:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("magnitude") >= lo)
        if hi is not None:
            cond = cond & (F.col("magnitude") < hi)
        aggs.append(F.count_if(cond).alias(name))
    counts = ev.groupBy("bin_start").agg(*aggs)
    step = {"d": "interval 1 day", "w": "interval 1 week", "m": "interval 1 month"}[bin]
    calendar = counts.agg(F.min("bin_start").alias("lo"), F.max("bin_start").alias("hi")) \
        .where(F.col("lo").isNotNull()) \
        .select(F.explode(F.sequence("lo", "hi", F.expr(step))).alias("bin_start"))
    names = [n for n, _, _ in MAGNITUDE_CLASSES]
    out = calendar.join(counts, "bin_start", "left")
    out = out.select("bin_start", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                                    for n in names])
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return out.withColumn("total", total)


def magnitude_frequency(catalog: DataFrame, tz: str) -> DataFrame:
    """Magnitude-frequency relation of accepted seismic events per month of local time.

    The completeness magnitude is the lower edge of the fullest bin of 0.1 (the lowest of equals). The b-value is the
    maximum-likelihood estimate from the events at or above it, null if none lies above that edge.
    """
    cents = (F.round("magnitude", 2).cast("decimal(12,2)") * 100).cast("long")
    e = catalog.where((F.col("status") == "accepted") & (F.col("event_type") == "seismic event") & F.col("magnitude").isNotNull())
    bins = (e.select(F.trunc(to_local(F.col("time_utc"), tz), "month").alias("month"), cents.alias("_m"))
            .groupBy("month", F.floor(F.col("_m") / 10).alias("_k")).agg(F.count("*").alias("_n"), F.sum("_m").alias("_s")))
    fullest = bins.groupBy("month").agg(F.max_by("_k", F.struct("_n", -F.col("_k"))).alias("_c"), F.sum("_n").alias("n_events"))
    above = (bins.join(fullest, "month").where("_k >= _c").groupBy("month", "n_events", "_c")
             .agg(F.sum("_n").alias("n_complete"), F.sum("_s").alias("_s")))
    excess = (F.col("_s") - F.col("n_complete") * F.col("_c") * 10) / (F.col("n_complete") * 100)
    b = F.when(excess > 0, F.lit(math.log10(math.e)) / excess)
    lowest = F.col("_c") / 10
    return above.select("month", "n_events", lowest.alias("completeness"), "n_complete",
                        (F.col("_s") / F.col("n_complete") / 100).alias("mean_magnitude"), b.alias("b_value"),
                        (F.log10("n_complete") + b * lowest).alias("a_value"))


def flag_for_reprocessing(catalog: DataFrame, start, end, event_type=None,
                          status=None) -> DataFrame:
    """Every catalog row with ``requeue`` set where time, type and status match."""
    cond = (F.col("time_utc") >= F.lit(start).cast("timestamp")) & \
        (F.col("time_utc") <= F.lit(end).cast("timestamp"))
    if event_type is not None:
        cond = cond & (F.col("event_type") == event_type)
    if status is not None:
        cond = cond & (F.col("status") == status)
    return catalog.withColumn("requeue", F.coalesce(cond, F.lit(False)))


def newest_first(catalog: DataFrame, limit: int | None = 100) -> DataFrame:
    """Catalog rows by descending origin time (ties by id), ranked from 1.

    With a limit Spark keeps a top-k per partition and merges those, so the
    cost of the sort does not grow with the catalog.
    """
    ordered = catalog.select("event_id", "time_utc") \
        .orderBy(F.col("time_utc").desc_nulls_last(), F.col("event_id").asc())
    if limit is not None:
        ordered = ordered.limit(limit)
    w = Window.orderBy(F.col("time_utc").desc_nulls_last(), F.col("event_id").asc())
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), "event_id", "time_utc")


def source_parameters(catalog: DataFrame, rho: float = 2700.0, vs: float = 3400.0) -> DataFrame:
    """Energy, potency, static stress drop (MPa) and apparent stress (Pa).

    Potency is ``M0 / (rho vs^2)``; the Brune radius is ``2.34 vs / (2 pi fc)``;
    stress drop is ``7 M0 / (16 r^3)``; apparent stress is ``2 E / potency``.
    Null inputs or zero divisors give null.
    """
    energy = F.col("energy_p") + F.col("energy_s")
    potency = F.col("seismic_moment") / F.lit(rho * vs * vs)
    fc = F.col("corner_frequency")
    radius = F.when(fc != 0, F.lit(2.34 * vs / (2 * math.pi)) / fc)
    drop = F.when(radius != 0, F.lit(7.0) * F.col("seismic_moment") / (F.lit(16.0) * radius ** 3)
                  / F.lit(1e6))
    apparent = F.when(potency != 0, F.lit(2.0) * energy / potency)
    return catalog.select("event_id", energy.alias("energy"), potency.alias("potency"),
                          drop.alias("static_stress_drop"), apparent.alias("apparent_stress"))


def new_events(incoming: DataFrame, catalog: DataFrame) -> DataFrame:
    """Incoming rows whose ``event_id`` is not in the catalog."""
    return incoming.join(catalog.select("event_id"), "event_id", "left_anti")


def without_neighbor(incoming: DataFrame, catalog: DataFrame, tolerance: float | None = 0.5,
                     time_col: str = "time_utc") -> DataFrame:
    """Drop incoming events within ``tolerance`` seconds (inclusive) of any stored event."""
    if tolerance is None:
        return incoming
    near = nearest_in_time(incoming, catalog.select("time_utc", "event_id"), time_col, "time_utc",
                           tolerance, ["event_id"])
    return near.where(F.col("_prev").isNull() & F.col("_next").isNull()) \
        .drop("_prev", "_next")


def catalog_drift(upstream_flat: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per event id on either side: time, location and magnitude differences."""
    u = upstream_flat.select("event_id", F.col("time_utc").alias("u_t"), F.col("x").alias("u_x"),
                             F.col("y").alias("u_y"), F.col("z").alias("u_z"),
                             F.col("magnitude").alias("u_m"), F.lit(True).alias("_u"))
    c = catalog.select("event_id", F.col("time_utc").alias("c_t"), F.col("x").alias("c_x"),
                       F.col("y").alias("c_y"), F.col("z").alias("c_z"),
                       F.col("magnitude").alias("c_m"), F.lit(True).alias("_c"))
    j = u.join(c, "event_id", "full_outer")
    both = F.col("_u").isNotNull() & F.col("_c").isNotNull()
    side = F.when(both, "both").when(F.col("_u").isNotNull(), "upstream_only") \
        .otherwise("local_only")
    shift = F.sqrt((F.col("c_x") - F.col("u_x")) ** 2 + (F.col("c_y") - F.col("u_y")) ** 2
                   + (F.col("c_z") - F.col("u_z")) ** 2)
    return j.select("event_id", side.alias("side"),
                    F.when(both, seconds_between(F.col("c_t"), F.col("u_t"))).alias("dt_seconds"),
                    F.when(both, shift).alias("shift_m"),
                    F.when(both, F.col("c_m") - F.col("u_m")).alias("dmag"))


def upstream_last_origin(events: DataFrame) -> DataFrame:
    """Upstream time from the last origin and magnitude from the last magnitude."""
    o = F.try_element_at("origins", F.lit(-1))
    m = F.try_element_at("magnitudes", F.lit(-1))
    return events.select("event_id", o["time"].alias("time_utc"), m["mag"].alias("mag"),
                         o.alias("_origin"), m.alias("_magnitude"))


def backfill_magnitudes(catalog: DataFrame, upstream: DataFrame, max_gap: float = 5.0) -> DataFrame:
    """For each local event, the upstream event nearest in time (ties: earlier, then
    smaller id); under ``max_gap`` seconds its magnitude becomes the new one.

    ``upstream`` holds current versions. Besides the report columns the result
    keeps the matched magnitude and origin structs (``_magnitude``, ``_origin``)
    so a writer can append them and make the magnitude preferred.
    """
    up = upstream_last_origin(upstream).where(F.col("time_utc").isNotNull())
    near = nearest_in_time(catalog.select("event_id", "time_utc", "magnitude"),
                           up.select(F.col("event_id").alias("src_id"), "time_utc", "mag",
                                     "_origin", "_magnitude"),
                           "time_utc", "time_utc", max_gap, ["src_id", "mag", "_origin",
                                                            "_magnitude"])
    best = nearest_one(F.col("_prev"), F.col("_next"), F.col("time_utc"), prefer_earlier=True)
    near = near.withColumn("_b", best)
    gap = F.abs(seconds_between(F.col("_b.t"), F.col("time_utc")))
    ok = gap < max_gap
    return near.select(
        "event_id",
        F.when(ok, F.col("_b.src_id")).alias("source_id"),
        F.when(ok, gap).alias("gap_seconds"),
        F.col("magnitude").alias("old_magnitude"),
        F.when(ok, F.col("_b.mag")).alias("new_magnitude"),
        F.when(ok, F.col("_b._magnitude")).alias("_magnitude"),
        F.when(ok, F.col("_b._origin")).alias("_origin"))


def reconcile_catalogs(upstream: DataFrame, catalog: DataFrame, as_of, days: float,
                       tolerance: float = 0.5) -> DataFrame:
    """One action per manually reviewed upstream event in ``[as_of - days, as_of - 1 h]``.

    First match wins: an accepted local event within the tolerance, or the same
    id stored with manual mode, means ``skip``; the same id stored and a rejected
    automatic event within the tolerance means ``reinstate`` that event; the
    same id stored otherwise means ``skip``; else ``ingest``.
    """
    flat = flatten_events(upstream)
    as_of = F.lit(as_of).cast("timestamp")
    lo = as_of - F.expr(f"make_dt_interval(0, 0, 0, {float(days) * 86400.0})")
    hi = as_of - F.expr("make_dt_interval(0, 1, 0, 0)")
    cand = flat.where((F.col("evaluation_mode") == "manual")
                      & ~F.coalesce(F.col("evaluation_status") == "rejected", F.lit(False))
                      & (F.col("time_utc") >= lo) & (F.col("time_utc") <= hi)) \
        .select("event_id", "time_utc")
    accepted = catalog.where(F.col("status") == "accepted").select("event_id", "time_utc")
    rejected = catalog.where((F.col("status") == "rejected")
                             & (F.col("evaluation_mode") == "automatic")).select("event_id",
                                                                                 "time_utc")
    a = nearest_in_time(cand, accepted, "time_utc", "time_utc", tolerance, ["event_id"])
    a = a.withColumn("_near_acc", F.col("_prev").isNotNull() | F.col("_next").isNotNull()) \
        .drop("_prev", "_next")
    r = nearest_in_time(a, rejected, "time_utc", "time_utc", tolerance, ["event_id"])
    r = r.withColumn("_rej", nearest_one(F.col("_prev"), F.col("_next"), F.col("time_utc"),
                                         prefer_earlier=False, tie="event_id")) \
        .drop("_prev", "_next")
    stored = catalog.select("event_id", F.col("evaluation_mode").alias("_mode"),
                            F.lit(True).alias("_stored"))
    j = r.join(stored, "event_id", "left")
    action = (F.when(F.col("_near_acc"), "skip")
              .when(F.col("_stored").isNotNull() & (F.col("_mode") == "manual"), "skip")
              .when(F.col("_stored").isNotNull() & F.col("_rej").isNotNull(), "reinstate")
              .when(F.col("_stored").isNotNull(), "skip")
              .otherwise("ingest"))
    j = j.withColumn("action", action)
    return j.select("event_id", "time_utc", "action",
                    F.when(F.col("action") == "reinstate", F.col("_rej.event_id"))
                    .alias("target_id"))


def drop_near_duplicates(events: DataFrame, seconds: float = 1.0, key: str = "event_id",
                         time_col: str = "time_utc") -> DataFrame:
    """Drop each event that has another event starting within ``seconds`` before
    it (inclusive); of events at the same time the smallest id stays.

    Pairs are found with a bucketed band join on time, so only events in
    neighbouring buckets meet."""
    others = events.select(F.col(key).alias("_other"), F.col(time_col).alias("_t"))
    near = bucket_band_join(events.select(key, time_col), others, time_col, "_t", seconds, 0.0)
    dup = near.where((F.col("_other") != F.col(key))
                     & ((F.col("_t") < F.col(time_col)) | (F.col("_other") < F.col(key)))).select(key).distinct()
    return events.join(dup, key, "left_anti")

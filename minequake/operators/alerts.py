"""Alerts as rows: large events, silent services and the alarm log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def severity(magnitude: Column, thresholds=(0.0, 1.0, 2.0)) -> Column:
    """Number of thresholds at or below the magnitude, minus one (-1: no alert)."""
    arr = F.array(*[F.lit(float(t)) for t in thresholds])
    return (F.size(F.filter(arr, lambda t: t <= magnitude)) - 1).cast("int")


def large_event_alerts(catalog: DataFrame, as_of, thresholds=(0.0, 1.0, 2.0),
                       labels=("moderate", "large", "major"), period: float = 3600.0,
                       sent: DataFrame | None = None) -> DataFrame:
    """One alert per accepted seismic event of the last ``period`` seconds whose
    magnitude reaches a threshold, leaving out events already in the alarm log."""
    as_of_c = F.lit(as_of).cast("timestamp")
    ev = catalog.where((F.col("status") == "accepted") & (F.col("event_type") == "seismic event")
                       & F.col("magnitude").isNotNull()
                       & (F.col("time_utc") > as_of_c - F.expr(f"make_dt_interval(0,0,0,{period})"))
                       & (F.col("time_utc") <= as_of_c))
    lv = severity(F.col("magnitude"), thresholds)
    lab = F.array(*[F.lit(x) for x in labels])
    ev = ev.withColumn("alert_level", lv).where(F.col("alert_level") >= 0) \
        .withColumn("label", F.get(lab, F.col("alert_level")))
    ev = ev.withColumn("subject", F.format_string("Seismic event M%.1f (%s)", F.col("magnitude"), F.col("label")))
    if sent is not None:
        ev = ev.join(sent.select("event_id"), "event_id", "left_anti")
    return ev.select("event_id", "time_utc", "magnitude", "alert_level", "label", "subject")


EPOCH_SECONDS = r"^\s*-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\s*$"


def parse_last_heard(message: Column) -> Column:
    """``last_heard`` from a JSON message: ISO text with ``Z``, an offset or no zone
    (UTC), or epoch seconds; null when missing or unparsable."""
    raw = F.get_json_object(message, "$.last_heard")
    epoch = F.when(raw.rlike(EPOCH_SECONDS), F.timestamp_micros(
        (F.trim(raw).try_cast("decimal(24,6)") * F.lit(1_000_000)).cast("bigint")))
    return F.coalesce(epoch, F.when(~raw.rlike(EPOCH_SECONDS), raw.try_cast("timestamp")))


def parse_heartbeats(heartbeats: DataFrame) -> DataFrame:
    """Heartbeat rows with the parsed ``last_heard`` and a ``valid`` flag."""
    lh = parse_last_heard(F.col("message"))
    return heartbeats.select("source", "received_at", lh.alias("last_heard")) \
        .withColumn("valid", F.col("last_heard").isNotNull())


def heartbeat_alerts(heartbeats: DataFrame, level1: float = 5.0, level2: float = 15.0,
                     recurrence: float = 60.0) -> DataFrame:
    """Silence level per source at every whole minute from the first to the last
    heartbeat, and whether a notification is due.

    Level 2 above ``level2`` minutes of silence, 1 above ``level1``, else 0.
    Entering 1 or 2 notifies; staying at 2 notifies again every ``recurrence``
    minutes from the entry; recovery is silent. The latest ``last_heard`` at or
    before each check is an as-of lookup: heartbeats and checks of a source are
    sorted together, never paired.
    """
    hb = parse_heartbeats(heartbeats.distinct()).where("valid")
    lo_us, hi_us = heartbeats.agg(F.min(F.unix_micros("received_at")),
                                  F.max(F.unix_micros("received_at"))).first()
    if lo_us is None:
        return heartbeats.sparkSession.createDataFrame(
            [], "source string, check_time timestamp, silence_minutes double, alert_level int, notify boolean")
    minute = 60_000_000
    first_us = -(-lo_us // minute) * minute
    last_us = (hi_us // minute) * minute
    sources = heartbeats.select("source").distinct()
    checks = sources.select("source", F.explode(F.sequence(
        F.timestamp_micros(F.lit(first_us)), F.timestamp_micros(F.lit(last_us)),
        F.expr("interval 1 minute"))).alias("check_time"))
    u = hb.select("source", F.col("last_heard").alias("_t"), F.lit(0).alias("_k"), F.col("last_heard").alias("_lh")) \
        .unionByName(checks.select("source", F.col("check_time").alias("_t"), F.lit(1).alias("_k"),
                                   F.lit(None).cast("timestamp").alias("_lh")))
    w = Window.partitionBy("source").orderBy("_t", "_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    u = u.withColumn("_last", F.last("_lh", ignorenulls=True).over(w)).where((F.col("_k") == 1)
                                                                            & F.col("_last").isNotNull())
    d = (F.unix_micros("_t") - F.unix_micros("_last")) / 60e6
    u = u.select("source", F.col("_t").alias("check_time"), d.alias("silence_minutes"))
    return silence_states(u, level1, level2, recurrence)


def silence_states(checks: DataFrame, level1: float = 5.0, level2: float = 15.0,
                   recurrence: float = 60.0) -> DataFrame:
    """Level and notification flag from ``source, check_time, silence_minutes`` rows.

    Consecutive checks of a source at the same level form a run; entering 1
    (from 0 or 2) or 2 notifies, and a run at level 2 notifies again whenever
    ``recurrence`` minutes have passed since its last notification.
    """
    u = checks.withColumn("alert_level", F.when(F.col("silence_minutes") > level2, 2)
                          .when(F.col("silence_minutes") > level1, 1).otherwise(0).cast("int"))
    ws = Window.partitionBy("source").orderBy("check_time")
    prev = F.coalesce(F.lag("alert_level").over(ws), F.lit(0))
    u = u.withColumn("_change", (F.col("alert_level") != prev).cast("int"))
    u = u.withColumn("_run", F.sum("_change").over(ws.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    run_start = F.min("check_time").over(Window.partitionBy("source", "_run"))
    since = (F.unix_micros("check_time") - F.unix_micros(run_start)) / 60e6
    u = u.withColumn("_since", since)
    # Within a level-2 run the last notification is the latest check at least
    # ``recurrence`` minutes after the previous one; with checks every minute this
    # is every ``recurrence`` minutes from the start of the run.
    rec = F.floor(F.col("_since") / recurrence) > F.floor(
        F.coalesce(F.lag("_since").over(Window.partitionBy("source", "_run").orderBy("check_time")), F.lit(-1.0))
        / recurrence)
    notify = ((F.col("alert_level") == 1) & (F.col("_change") == 1)) | \
        ((F.col("alert_level") == 2) & ((F.col("_change") == 1) | rec))
    return u.withColumn("notify", notify).select("source", "check_time", "silence_minutes", "alert_level", "notify")


def latest_alarms(alarms: DataFrame) -> DataFrame:
    """Per alert type: the latest state row's time and level, and the latest time a
    notification was sent."""
    return alarms.groupBy("alert_type").agg(
        F.max("time").alias("latest_time"),
        F.max_by("alert_level", "time").alias("latest_level"),
        F.max(F.when(F.col("alert_sent"), F.col("time"))).alias("last_sent_time"))

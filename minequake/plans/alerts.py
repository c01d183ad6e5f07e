"""Alert jobs: large events, heartbeats and the alarm log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minequake.operators import alerts as al
from minequake.tables import load, scalar


def large_event_alerts(spark: SparkSession, root: str, as_of=None, period: float = 3600.0,
                       sent_log: str | None = None, out: str | None = None) -> DataFrame:
    """Alerts for accepted seismic events of the last period that reach a severity
    threshold; ``as_of`` defaults to the latest event. Events already in the
    alarm log at ``sent_log`` are left out; with ``out`` new alerts are appended."""
    c = load(spark, root, "event_catalog")
    if as_of is None:
        as_of = scalar(c.agg(F.max("time_utc")))
    sent = spark.read.parquet(sent_log) if sent_log else None
    res = al.large_event_alerts(c, as_of, period=period, sent=sent)
    if out:
        res.write.mode("append").parquet(out)
    return res


def parse_heartbeats(spark: SparkSession, root: str) -> DataFrame:
    """Heartbeat messages with their parsed last-heard time."""
    return al.parse_heartbeats(load(spark, root, "heartbeats"))


def heartbeat_alerts(spark: SparkSession, root: str, level1: float = 5.0, level2: float = 15.0,
                     recurrence: float = 60.0, out: str | None = None) -> DataFrame:
    """Silence level and notification flag per source and minute; with ``out`` every
    check's state row is appended to the alarm log."""
    res = al.heartbeat_alerts(load(spark, root, "heartbeats"), level1, level2, recurrence)
    if out:
        res.select(F.col("check_time").alias("time"), F.concat(F.lit("heartbeat:"), "source").alias("alert_type"),
                   "alert_level", F.col("notify").alias("alert_sent"),
                   F.concat(F.lit("Silent source "), "source").alias("subject")) \
            .write.mode("append").parquet(out)
    return res

"""Event bundles handed from one processing stage to the next as messages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minequake.operators import events as ev
from minequake.operators import traces as tr
from minequake.plans.events import sensor_bundles
from minequake.session import scratch_path
from minequake.sources import messages as ms
from minequake.tables import load

BUNDLE = ("sensor string, start_us long, sample_rate double, packed string, p_time string, s_time string, "
          "p_residual double, s_residual double, distance double")


def event_bundles(spark: SparkSession, root: str) -> DataFrame:
    """One message per event and sensor with a composite waveform: the event's id is the key, its origin time the
    timestamp, and the value holds the sensor's picks and its waveform as packed text."""
    fixed = load(spark, root, "event_traces").where(F.col("kind") == "fixed")
    waves = tr.composite(fixed, ms.packed_text, "string").select(
        "event_id", "sensor", F.unix_micros("start_time").alias("start_us"), F.col("samples").alias("packed"))
    # The rate of the channels that the composite is made of: the longest, then the earliest.
    rates = fixed.groupBy("event_id", "sensor").agg(
        F.min_by("sample_rate", F.struct(-F.size("samples"), "start_time", "channel")).alias("sample_rate"))
    feed = load(spark, root, "quake_events").select("event_id", "modified_at", "preferred_origin_id", "origins")
    current = ev.current_versions(feed)
    times = current.select("event_id", ev.preferred_origin(current)["time"].alias("time_utc"))
    rows = waves.join(rates, ["event_id", "sensor"]).join(times, "event_id").join(sensor_bundles(spark, root), ["event_id", "sensor"], "left")
    blank = {"p_time": "", "s_time": "", "p_residual": 0.0, "s_residual": 0.0, "distance": 0.0}
    rows = rows.fillna(blank).withColumn("value", F.to_json(F.struct("sensor", "start_us", "sample_rate", "packed", *blank)))
    return rows.select(F.col("event_id").alias("key"), "value", F.col("time_utc").alias("timestamp"))


def read_bundles(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The event bundles in ``messages``, with their samples, and the messages that cannot be read."""
    rows, damaged = ms.read_messages(messages, BUNDLE)
    rows = rows.withColumn("samples", ms.unpack_samples(F.col("packed")).cast("array<float>"))
    whole = F.col("samples").isNotNull() & F.col("sensor").isNotNull()
    bundles = rows.where(whole).select(
        F.col("key").alias("event_id"), "sensor", F.col("timestamp").alias("message_time"), F.timestamp_micros("start_us").alias("start_time"),
        "sample_rate", "samples", "p_time", "s_time", "p_residual", "s_residual", "distance")
    return bundles, damaged.unionByName(rows.where(~whole).select(damaged.columns))


def exchange_event_bundles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write event bundles as messages below ``out`` and return those read back; unreadable ones go to a quarantine table."""
    out = out or scratch_path(spark, "event-bundles")
    event_bundles(spark, root).write.parquet(os.path.join(out, "messages"))
    bundles, damaged = read_bundles(spark.read.parquet(os.path.join(out, "messages")))
    damaged.write.parquet(os.path.join(out, "quarantine"))
    return bundles

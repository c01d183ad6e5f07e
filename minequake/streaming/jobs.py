"""Streaming jobs over a folder of tables: each drains its stream and returns the sink."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minequake.operators import events as ev
from minequake.session import checkpoint_dir, scratch_path, written
from minequake.streaming import records as rs
from minequake.tables import read_log


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one table: a folder of Parquet files, or a single
    ``name.parquet`` file picked from ``root`` by a glob filter."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    schema = table.schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if any(f"/{name}.parquet/" in file for file in table.inputFiles()[:1]):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def drain(stream: DataFrame, sink: str, checkpoint: str, mode: str = "append") -> None:
    """Run a streaming query until its input is exhausted (``availableNow``)."""
    q = stream.writeStream.format("parquet").option("path", sink) \
        .option("checkpointLocation", checkpoint).outputMode(mode).trigger(availableNow=True).start()
    q.awaitTermination()


def drain_updates(stream: DataFrame, keys: list[str], sink: str, checkpoint: str) -> DataFrame:
    """Run an aggregating stream in update mode until its input is exhausted.

    Each micro-batch appends its changed rows tagged with the batch id; the
    table read back keeps the last version of every key. A retried batch
    writes identical rows, so the result is the same after a failure.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(sink)

    q = stream.writeStream.outputMode("update").foreachBatch(write) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    spark = stream.sparkSession
    cols = [c for c in stream.columns if c not in keys]
    log = spark.read.schema(stream.schema.add("_batch", "long")).parquet(sink)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def _run_updates(spark: SparkSession, stream: DataFrame, keys: list[str], name: str,
                 sink: str | None) -> DataFrame:
    checkpoint_dir(spark)
    base = sink or scratch_path(spark, name)
    return drain_updates(stream, keys, os.path.join(base, "data"), os.path.join(base, "checkpoint"))


def _run(spark: SparkSession, stream: DataFrame, name: str, sink: str | None) -> DataFrame:
    checkpoint_dir(spark)
    base = sink or scratch_path(spark, name)
    out, ckpt = os.path.join(base, "data"), os.path.join(base, "checkpoint")
    drain(stream, out, ckpt)
    return spark.read.schema(stream.schema).parquet(out)


def tumbling_record_counts(spark: SparkSession, root: str, sink: str | None = None, max_files: int | None = None) -> DataFrame:
    """Chunks per sensor, channel and 2 s window (first 200 ms shared with the previous window).

    The stream appends chunk headers to a checkpointed table and the windows are counted from there, so chunks that come
    late or again in any batch give the counts of the whole table.
    """
    headers = _run(spark, rs.chunk_channels(table_stream(spark, root, "recordings", max_files)), "tumbling", sink)
    return rs.tumbling_counts(headers.distinct())


def hopping_record_counts(spark: SparkSession, root: str, sink: str | None = None,
                          expiry: str = "5 hours") -> DataFrame:
    """Chunks per sensor, channel and hopping 1.2 s window every second over mid-times,
    with state expiring after ``expiry`` of event time."""
    rec = table_stream(spark, root, "recordings")
    ch = rs.chunk_channels(rec).withColumn("mid_time", rs.mid_time(F.col("time"), F.col("end_time"))) \
        .withWatermark("mid_time", expiry) \
        .dropDuplicatesWithinWatermark(["sensor", "channel", "time", "end_time", "sample_count", "sample_rate"])
    w = F.window("mid_time", "1200 milliseconds", "1 second")
    agg = ch.groupBy("sensor", "channel", w.alias("w")).agg(F.count(F.lit(1)).alias("n_chunks")) \
        .select("sensor", "channel", F.col("w.start").alias("window_start"), "n_chunks")
    return _run_updates(spark, agg, ["sensor", "channel", "window_start"], "hopping", sink)


def settled_events(versions: DataFrame, hold_back: str | None) -> DataFrame:
    """The newest version of each event, one row per ``event_id``.

    With ``hold_back``, events wait until their time is that much older than the latest one seen."""
    newest = versions.groupBy("event_id").agg(F.max_by(F.struct("event_time", "modified_at", "event_type"), "modified_at").alias("v")) \
        .select("event_id", "v.*")
    if hold_back is None:
        return newest
    latest = versions.agg(F.max("event_time").alias("_latest"))
    return newest.join(F.broadcast(latest), F.col("event_time") <= F.col("_latest") - F.expr(f"interval {hold_back}")).drop("_latest")


def stream_new_events(spark: SparkSession, root: str, hold_back: str = "2 minutes", sink: str | None = None,
                      max_files: int | None = None, more_to_come: bool = False) -> DataFrame:
    """Incremental upstream feed: every event with an origin once, in its newest version.

    New rows are appended to a checkpointed table, so a restart with the same ``sink`` neither loses nor repeats
    any. The end of the input settles every event; while ``more_to_come``, the newest ``hold_back`` waits.
    """
    located = ev.with_preferred(table_stream(spark, root, "quake_events", max_files)).where(F.col("_origin.time").isNotNull()) \
        .select("event_id", F.col("_origin.time").alias("event_time"), "modified_at", "event_type")
    return settled_events(_run(spark, located, "new-events", sink), hold_back if more_to_come else None)


def stream_cluster_activity(spark: SparkSession, root: str, sink: str | None = None, hours: float = 1.0,
                            slide_minutes: int = 15, bandwidth: float = 100.0, min_events: int = 5) -> DataFrame:
    """Cluster alerts per sliding one-hour window of accepted seismic events.

    The catalog is read as a stream of located accepted seismic events into a
    checkpointed table; windows are then clustered together, each window an
    independent group of the same mean-shift rounds.
    """
    from minequake.plans.clustering import window_clusters
    ev = table_stream(spark, root, "event_catalog").where(
        (F.col("status") == "accepted") & (F.col("event_type") == "seismic event")) \
        .select("event_id", "time_utc", "x", "y", "z", "magnitude", "status", "event_type")
    landed = _run(spark, ev, "cluster-events", sink)
    return window_clusters(landed, hours, slide_minutes, bandwidth, min_events)


def detect_triggers_stream(spark: SparkSession, root: str, sink: str | None = None, max_files: int | None = None,
                           sta: float = 0.01, lta: float = 0.1, on: float = 5.0, off: float = 3.0) -> DataFrame:
    """STA/LTA triggers per sensor over the recording stream.

    The stream adds each chunk's composite trace to a checkpointed table, from which the triggers are found. Chunks may come
    late, overlap or repeat in any batch: the result is that of the whole table, triggers still open at its end included.
    """
    from minequake.operators import live_triggers as lt
    from minequake.tables import load
    composites = _run(spark, lt.composite_chunks(table_stream(spark, root, "recordings", max_files)), "composites", sink)
    return lt.detect_triggers(composites, load(spark, root, "sensors"), sta, lta, on, off)


def stream_network_detections(spark: SparkSession, root: str, sink: str | None = None, min_sensors: int = 10,
                              max_files: int | None = None) -> DataFrame:
    """Greedy network detections over the trigger stream of the detection band, up to date after every batch.

    Triggers may come in any order, late or repeated: once the input is read, the result is that of the batch
    association. With the same ``sink``, a later run goes on with the triggers not read yet.
    """
    from minequake.operators import live_detection as ld
    from minequake.operators.triggers import DETECTION_BAND
    checkpoint_dir(spark)
    base = sink or scratch_path(spark, "network-detections")
    onset_log, found_log = os.path.join(base, "onsets"), os.path.join(base, "detections")
    trig = table_stream(spark, root, "sensor_triggers", max_files)
    onsets = trig.where((F.col("band") == DETECTION_BAND) & F.col("on_time").isNotNull()).select("sensor", "on_time")
    schema = "detection_time timestamp, support long, island_start timestamp, island_end timestamp, revision long"

    def settle(batch: DataFrame, batch_id: int) -> None:
        # A batch tried again after a failure appends the same rows, which count once.
        session = batch.sparkSession
        new = written(batch.distinct(), "new-onsets")
        new.write.mode("append").parquet(onset_log)
        changed = ld.changed_detections(session.read.schema(onsets.schema).parquet(onset_log), new, min_sensors)
        changed.withColumn("revision", F.lit(batch_id).cast("long")).write.mode("append").parquet(found_log)

    onsets.writeStream.foreachBatch(settle).option("checkpointLocation", os.path.join(base, "checkpoint")) \
        .trigger(availableNow=True).start().awaitTermination()
    return ld.standing_detections(read_log(spark, found_log, schema))


def stream_recording_segments(spark: SparkSession, root: str, sink: str | None = None, length_s: float = 2.0,
                              overlap_s: float = 0.02, max_files: int | None = None) -> DataFrame:
    """Segments per sensor and two-second window (by default) of the recording stream, overlapping by 20 ms.

    Every sample is in a segment, however late its chunk comes; a gap in a window splits its segment."""
    from minequake.operators import live_segments as ls
    pieces = ls.recording_pieces(table_stream(spark, root, "recordings", max_files), length_s, overlap_s)
    return ls.joined_segments(_run(spark, pieces, "recording-pieces", sink), length_s)

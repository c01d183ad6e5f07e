"""A live alarm log fed by two streams: silent services and large seismic events.

The log only grows. An alert is a row; should late input show that it was wrong, another row takes it back. What
stands is the newest row of each alert, so a batch that is tried again, or a restart, neither loses nor repeats one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minequake.operators import alerts as al
from minequake.session import checkpoint_dir, scratch_path, written
from minequake.streaming.jobs import table_stream
from minequake.tables import read_log

KEYS = ["alert_type", "subject_id", "time"]
LOG_SCHEMA = "alert_type string, subject_id string, time timestamp, alert_level int, stands boolean, revision long"


def standing_alerts(log: DataFrame) -> DataFrame:
    """The alerts of an alarm log that have not been taken back, each once."""
    newest = log.groupBy(*KEYS).agg(F.max_by(F.struct("alert_level", "stands"), F.struct("revision", "stands")).alias("row"))
    return newest.where("row.stands").select(*KEYS, F.col("row.alert_level").alias("alert_level"))


def changes(alerts: DataFrame, standing: DataFrame, take_back: bool) -> DataFrame:
    """Log rows that turn the ``standing`` alerts into ``alerts``; without ``take_back`` they only add some."""
    known = standing.select(*KEYS, F.col("alert_level").alias("known_level"))
    both = alerts.distinct().join(known, KEYS, "full_outer" if take_back else "left")
    changed = both.where(~F.col("alert_level").eqNullSafe(F.col("known_level")))
    return changed.select(*KEYS, F.coalesce("alert_level", "known_level").alias("alert_level"), F.col("alert_level").isNotNull().alias("stands"))


def large_events(catalog: DataFrame) -> DataFrame:
    """An alert for every accepted seismic event whose magnitude reaches a threshold, whatever its age."""
    events = catalog.where("status = 'accepted' and event_type = 'seismic event' and magnitude is not null")
    return (events.select(F.lit("large event").alias("alert_type"), F.col("event_id").alias("subject_id"),
                          F.col("time_utc").alias("time"), al.severity(F.col("magnitude")).alias("alert_level")).where("alert_level >= 0"))


def silent_services(heartbeats: DataFrame) -> DataFrame:
    """The notifications due for silent services, from all heartbeats so far."""
    return (al.heartbeat_alerts(heartbeats).where("notify")
            .select(F.lit("heartbeat").alias("alert_type"), F.col("source").alias("subject_id"), F.col("check_time").alias("time"), "alert_level"))


def live_alerts(spark: SparkSession, root: str, sink: str | None = None, max_files: int | None = None) -> DataFrame:
    """Alerts for silent services and large seismic events, from the heartbeat and catalog streams.

    Both streams append to the alarm log below ``sink`` and go on where they stopped when run again. A heartbeat
    that comes late corrects the silences it disproves, so the log ends up as if all had come in time.
    """
    checkpoint_dir(spark)
    base = sink or scratch_path(spark, "live-alerts")
    log, heard = os.path.join(base, "alarms"), os.path.join(base, "heartbeats")
    beats, catalog = (table_stream(spark, root, name, max_files) for name in ("heartbeats", "event_catalog"))

    def append(alerts: DataFrame, kind: str, batch_id: int, take_back: bool) -> None:
        session = alerts.sparkSession
        standing = standing_alerts(read_log(session, log, LOG_SCHEMA).where(F.col("alert_type") == kind))
        new = written(changes(alerts, standing, take_back).withColumn("revision", F.lit(batch_id).cast("long")), "new-alerts")
        # Each stream has its own folder, as two writers of one folder would remove each other's unfinished files.
        new.drop("alert_type").write.mode("append").parquet(f"{log}/alert_type={kind}")

    def hear(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(heard)
        append(silent_services(batch.sparkSession.read.schema(beats.schema).parquet(heard)), "heartbeat", batch_id, True)

    def judge(batch: DataFrame, batch_id: int) -> None:
        append(large_events(batch), "large event", batch_id, False)

    runs = [stream.writeStream.foreachBatch(step).option("checkpointLocation", os.path.join(base, name)).trigger(availableNow=True).start()
            for stream, step, name in ((beats, hear, "heartbeat-progress"), (catalog, judge, "catalog-progress"))]
    for run in runs:
        run.awaitTermination()
    return standing_alerts(read_log(spark, log, LOG_SCHEMA))

"""Network detection over the live trigger stream.

Onsets arrive in any order and may be late or sent again. Each batch is added to a
table of all onsets, and only the stretch of time around the new ones is associated
again, with the batch job's own operator and parallel over its islands. Onsets are
never taken away, so islands only grow or merge: a later island replaces the earlier
ones inside its span, and what is left always equals one pass over all onsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minequake.operators.triggers import associate_islands
from minequake.session import written

BUCKET_S = 600.0


def _bucket(time: str | Column, shift_us: int = 0) -> Column:
    return F.floor((F.unix_micros(time) + shift_us) / int(BUCKET_S * 1e6)).cast("bigint")


def _buckets(start: str, end: str, margin_us: int) -> Column:
    """Every time bucket that the span, widened by the margin, touches."""
    return F.explode(F.sequence(_bucket(start, -margin_us), _bucket(end, margin_us))).alias("bucket")


def changed_detections(onsets: DataFrame, new: DataFrame, min_sensors: int = 10, window: float = 1.0,
                       before: float = 0.5, after: float = 1.5) -> DataFrame:
    """Detections, with their islands' spans, of all islands that the ``new`` onsets may have changed.

    ``onsets`` holds every onset so far, the new ones included; both have ``sensor`` and ``on_time``. Only the time
    buckets of new onsets and their neighbours are read. Where an island reaches the edge of what was read, the next
    buckets are added and the stretch is done again.
    """
    margin = int(round((max(after, before + window) + window) * 1e6))
    touched = written(new.select(_buckets("on_time", "on_time", margin)).distinct(), "touched-buckets")
    region = touched
    while True:
        region = written(region.select(F.explode(F.array(*(F.col("bucket") + i for i in (-1, 0, 1)))).alias("bucket")).distinct(), "read-buckets")
        first, last = region.agg(F.min("bucket"), F.max("bucket")).first()
        if first is None:
            rows = onsets.limit(0)
        else:
            width = int(BUCKET_S * 1e6)
            span = F.col("on_time").between(F.timestamp_micros(F.lit(first * width)), F.timestamp_micros(F.lit((last + 1) * width)))
            rows = onsets.where(span).withColumn("bucket", _bucket("on_time")).join(region, "bucket", "left_semi")
        found = associate_islands(rows.select("sensor", "on_time").distinct(), min_sensors, window, before, after, BUCKET_S)
        found = written(found.select("*", _buckets("island_start", "island_end", 0)).join(touched, "bucket", "left_semi")
                        .drop("bucket").distinct(), "changed-detections")
        wanted = found.select(_buckets("island_start", "island_end", margin)).distinct()
        if wanted.join(region, "bucket", "left_anti").isEmpty():
            return found
        region = region.unionByName(wanted)


def standing_detections(log: DataFrame) -> DataFrame:
    """The detections of ``log`` that no later ``revision`` has replaced, each once."""
    width = int(BUCKET_S * 1e6)
    islands = log.select("island_start", "island_end", "revision").distinct()
    later = islands.select(F.col("island_start").alias("later_start"), F.col("island_end").alias("later_end"),
                           F.col("revision").alias("later_revision"), _buckets("island_start", "island_end", 0))
    found = log.distinct().withColumn("bucket", F.floor(F.unix_micros("island_start") / width).cast("bigint"))
    replaced = (found["bucket"] == later["bucket"]) & (F.col("later_revision") > F.col("revision")) \
        & F.col("island_start").between(F.col("later_start"), F.col("later_end"))
    return found.join(later, replaced, "left_anti").select("detection_time", "support")

"""Windowed chunk counts over the recording feed (batch and stream share the code)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minequake.operators.recordings import CHUNK_KEY


def chunk_channels(recordings: DataFrame) -> DataFrame:
    """One row per chunk header and non-null channel (no samples)."""
    arr = F.array(*[F.when(F.col(c).isNotNull(), F.lit(code)) for code, c in (("X", "x"), ("Y", "y"), ("Z", "z"))])
    return recordings.select(*CHUNK_KEY, F.explode(F.filter(arr, lambda c: c.isNotNull())).alias("channel"))


def tumbling_counts(chunks: DataFrame, length_ms: int = 2000, overlap_ms: int = 200) -> DataFrame:
    """Chunks per sensor, channel and ``length`` window by start time; a chunk in the
    first ``overlap`` of a window also counts for the previous one.

    That is a sliding window of ``length + overlap`` every ``length``, which
    Structured Streaming evaluates incrementally with a watermark.
    """
    w = F.window("time", f"{length_ms + overlap_ms} milliseconds", f"{length_ms} milliseconds")
    return chunks.groupBy("sensor", "channel", w.alias("w")).agg(F.count(F.lit(1)).alias("n_chunks")) \
        .select("sensor", "channel", F.col("w.start").alias("window_start"), "n_chunks")


def mid_time(start: F.Column, end: F.Column) -> F.Column:
    """Midpoint of a chunk, floored to the microsecond."""
    s, e = F.unix_micros(start), F.unix_micros(end)
    return F.timestamp_micros(s + F.floor((e - s) / 2).cast("bigint"))


def hopping_counts(chunks: DataFrame, size_ms: int = 1200, step_ms: int = 1000) -> DataFrame:
    """Chunks per sensor, channel and hopping window over chunk mid-times."""
    c = chunks.withColumn("mid_time", mid_time(F.col("time"), F.col("end_time")))
    w = F.window("mid_time", f"{size_ms} milliseconds", f"{step_ms} milliseconds")
    return c.groupBy("sensor", "channel", w.alias("w")).agg(F.count(F.lit(1)).alias("n_chunks")) \
        .select("sensor", "channel", F.col("w.start").alias("window_start"), "n_chunks")

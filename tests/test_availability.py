"""Daily data availability, and chunk counts of a stream whose chunks come late."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from minequake.streaming import jobs, records

DAY = datetime(2024, 3, 1, tzinfo=timezone.utc)


def test_late_and_repeated_chunks_are_counted_once(spark, sf01, scratch):
    rec = spark.read.parquet(f"{sf01}/recordings.parquet")
    path = os.path.join(scratch, "recordings.parquet")
    newest_first = rec.orderBy(rec["time"].desc()).select("time", "end_time", "sensor", "sample_count", "sample_rate", "x", "y", "z")
    newest_first.repartitionByRange(6, newest_first["time"].desc()).write.parquet(path)
    newest_first.limit(50).coalesce(1).write.mode("append").parquet(path)
    streamed = jobs.tumbling_record_counts(spark, scratch, max_files=1)
    batch = records.tumbling_counts(records.chunk_channels(rec).distinct())
    assert streamed.count() == batch.count() and streamed.exceptAll(batch).count() == 0

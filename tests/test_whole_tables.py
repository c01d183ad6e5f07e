"""Jobs without bounds read their whole tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from minequake.plans import production, waveforms
from minequake.tables import load


def test_open_bounds_keep_every_recording(spark, sf01):
    chunks = load(spark, sf01, "recordings").select("sensor", "time", "end_time").distinct()
    got = waveforms.scan_recordings(spark, sf01).select("sensor", "start_time").distinct().count()
    assert got == chunks.select("sensor", "time").distinct().count()
    start, end = chunks.agg(F.min("time"), F.max("end_time")).first()
    middle = start + (end - start) / 2
    late = waveforms.scan_recordings(spark, sf01, start=middle).select("sensor", "start_time").distinct().count()
    assert late == chunks.where(F.col("end_time") >= F.lit(middle)).select("sensor", "time").distinct().count()


def test_extract_holds_both_tables(spark, sf01):
    got = {r["source_table"]: r["count"] for r in production.read_remote_table(spark, sf01).groupBy("source_table").count().collect()}
    assert got == {name: load(spark, sf01, name).count() for name in ("allocations", "surveys")}

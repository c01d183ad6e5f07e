"""Production-log and blast jobs: decoding, cycles, blast placement and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minequake import SITE_TZ
from minequake.functions.geometry import distance3d
from minequake.functions.text import blast_id, shift_id
from minequake.operators import blasts as bz
from minequake.operators import production as pr
from minequake.operators.timejoin import bucket_band_join
from minequake.session import scratch_path
from minequake.sources import catalog_io
from minequake.sources.remote import read_table
from minequake.tables import load, scalar


def _t(spark, root, name):
    return load(spark, root, name)


def _max_alloc_time(spark, root):
    return scalar(_t(spark, root, "allocations").agg(F.max("time")))


def _cycles(spark, root, as_of=None):
    if as_of is None:
        as_of = _max_alloc_time(spark, root)
    return pr.cycle_bounds(_t(spark, root, "allocations"), as_of)


def _blasts(spark, root):
    return bz.blasts(_t(spark, root, "location_measures"), _t(spark, root, "allocations"),
                     _t(spark, root, "alloc_measures"))


def _segments(spark, root):
    return bz.survey_segments(_t(spark, root, "surveys"))


def shift_ids(spark: SparkSession, root: str) -> DataFrame:
    """Day (``DS``) or night (``NS``) shift id of each distinct shift key."""
    keys = _t(spark, root, "allocations").select("shift_key").distinct()
    return keys.select("shift_key", shift_id(F.col("shift_key")).alias("shift_id"))


def blast_ids(spark: SparkSession, root: str) -> DataFrame:
    """Blast id of each distinct blast time and heading, as the blast log stores it."""
    lm = _t(spark, root, "location_measures").where(F.col("location_code").isNotNull()) \
        .select("time", F.col("location_code").alias("heading")).distinct()
    return lm.select("time", "heading", blast_id(F.col("time"), F.col("heading")).alias("blast_id"))


def blast_heading_keys(spark: SparkSession, root: str) -> DataFrame:
    """Short and exact heading keys of production-log and survey heading names."""
    return bz.heading_keys(_t(spark, root, "log_codes"), _t(spark, root, "surveys"))


def decode_activity(spark: SparkSession, root: str) -> DataFrame:
    """Production-log measure facts with readable dimension names."""
    return pr.decode_activity(_t(spark, root, "allocations"), _t(spark, root, "alloc_measures"),
                              _t(spark, root, "log_codes"))


def select_activity(spark: SparkSession, root: str, status_in=("drl", "lop", "chg"),
                    function_not_in=("f-lhd", "f-scl"), since=None) -> DataFrame:
    """Coded activity passing include and exclude lists, ignoring case."""
    act = pr.coded_activity(_t(spark, root, "allocations"), _t(spark, root, "alloc_measures"),
                            _t(spark, root, "log_codes"))
    return pr.select_activity(act, status_in=status_in, function_not_in=function_not_in, since=since)


def dedupe_activity(spark: SparkSession, root: str) -> DataFrame:
    """One drilling record per heading and time."""
    return pr.dedupe_activity(_t(spark, root, "allocations"))


def cycle_bounds(spark: SparkSession, root: str, as_of=None, gap_hours: float = 15.0) -> DataFrame:
    """Drill-charge-blast cycles per heading; the last ends at ``as_of`` (default:
    the latest allocation)."""
    if as_of is None:
        as_of = _max_alloc_time(spark, root)
    return pr.cycle_bounds(_t(spark, root, "allocations"), as_of, gap_hours)


def cycle_status(spark: SparkSession, root: str) -> DataFrame:
    """Advance sums and counts and the status of each cycle."""
    out = pr.cycle_status(_cycles(spark, root), _t(spark, root, "location_measures"))
    return out.select("heading", "start_time", "full_round", "full_round_count", "strip_round",
                      "strip_count", "safety_bay", "safety_bay_count", "cycle_status")


def cycle_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle: chainage, charge hours, holes, explosive, advances, blast time, status."""
    act = pr.decode_activity(_t(spark, root, "allocations"), _t(spark, root, "alloc_measures"),
                             _t(spark, root, "log_codes"), keep=("location_code",))
    out = pr.cycle_summary(_cycles(spark, root), act, _t(spark, root, "location_measures"))
    return out.select("shift_id", "heading", "start_time", "end_time", "charge_hours", "holes",
                      "explosive", "full_round", "full_round_count", "strip_round", "strip_count",
                      "safety_bay", "safety_bay_count", "last_cycle", "chainage", "blast_time",
                      "cycle_status")


def fill_chainage(spark: SparkSession, root: str) -> DataFrame:
    """Chainage per drilling record with running maximum and minimum fill."""
    return pr.fill_chainage(_t(spark, root, "allocations"), _t(spark, root, "alloc_measures"))


def fired_cycles(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Cycles whose blast happened by ``as_of`` (default: the latest allocation)."""
    if as_of is None:
        as_of = _max_alloc_time(spark, root)
    out = pr.fired_cycles(_cycles(spark, root), _t(spark, root, "location_measures"), as_of)
    return out.select("heading", "start_time", "blast_time")


def union_measures(spark: SparkSession, root: str) -> DataFrame:
    """Equipment and location measure rows in one table."""
    return pr.union_measures(_t(spark, root, "allocations"), _t(spark, root, "alloc_measures"),
                             _t(spark, root, "location_measures"))


def attach_measures(spark: SparkSession, root: str) -> DataFrame:
    """Each cycle with the measure rows inside its interval."""
    return pr.attach_measures(_cycles(spark, root), _t(spark, root, "allocations"),
                              _t(spark, root, "alloc_measures"))


def heading_advance_report(spark: SparkSession, root: str, tz: str = SITE_TZ) -> DataFrame:
    """Monthly rounds, advance and explosive per heading."""
    return pr.heading_advance_report(_t(spark, root, "location_measures"),
                                     _t(spark, root, "allocations"),
                                     _t(spark, root, "alloc_measures"), tz)


def valid_surveys(spark: SparkSession, root: str, as_of=None, days_old: float = 60.0) -> DataFrame:
    """Surveyed segments usable for matching; ``as_of`` defaults to the latest excavation."""
    s = _t(spark, root, "surveys")
    if as_of is None:
        as_of = scalar(s.agg(F.max("excavated")))
    return bz.valid_surveys(s, as_of, days_old)


def match_by_chainage(spark: SparkSession, root: str) -> DataFrame:
    """Pass 1 of blast placement."""
    return bz.match_by_chainage(_blasts(spark, root), _segments(spark, root))


def match_by_previous_blast(spark: SparkSession, root: str, days: float = 14.0) -> DataFrame:
    """Pass 2 of blast placement, over the blasts pass 1 left."""
    bl = _blasts(spark, root)
    p1 = bz.match_by_chainage(bl, _segments(spark, root))
    return bz.match_by_previous_blast(bl, p1, days)


def match_by_projection(spark: SparkSession, root: str, chainage_range: float = 30.0) -> DataFrame:
    """Pass 3 of blast placement, over the blasts passes 1 and 2 left."""
    bl = _blasts(spark, root)
    seg = _segments(spark, root)
    p1 = bz.match_by_chainage(bl, seg)
    p2 = bz.match_by_previous_blast(bl, p1)
    left = bl.join(p1.select("blast_id").unionByName(p2.select("blast_id")), "blast_id", "left_anti")
    return bz.match_by_projection(left, seg, chainage_range)


def match_by_survey_date(spark: SparkSession, root: str, days: float = 14.0) -> DataFrame:
    """Pass 4 of blast placement, over the blasts passes 1 to 3 left."""
    bl = _blasts(spark, root)
    seg = _segments(spark, root)
    p1 = bz.match_by_chainage(bl, seg)
    p2 = bz.match_by_previous_blast(bl, p1)
    left = bl.join(p1.select("blast_id").unionByName(p2.select("blast_id")), "blast_id", "left_anti")
    p3 = bz.match_by_projection(left, seg)
    left = left.join(p3.select("blast_id"), "blast_id", "left_anti")
    return bz.match_by_survey_date(left, seg, days)


def locate_blasts(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Production log to blast log: the blasts of cycles fired by ``as_of`` (default: the latest
    allocation), placed by four passes over the valid surveys.

    The log in ``out`` (a new folder below the checkpoint folder by default) has a ``matched`` and an ``unmatched``
    table, both kept as snapshots. A run takes up the newest ones: unmatched blasts are tried again, accurately placed ones
    stay, and other rows are replaced by blast id. Returns the whole log; ``correctness`` is null for blasts
    without a place.
    """
    if as_of is None:
        as_of = _max_alloc_time(spark, root)
    if out is None:
        out = scratch_path(spark, "blast-log")
    fired = pr.fired_cycles(_cycles(spark, root, as_of), _t(spark, root, "location_measures"), as_of)
    pending = bz.describe_blasts(fired, _t(spark, root, "allocations"), _t(spark, root, "alloc_measures"))
    earlier = catalog_io.read_latest_snapshot(spark, f"{out}/matched")
    backlog = catalog_io.read_latest_snapshot(spark, f"{out}/unmatched")
    placed = None if earlier is None else earlier.where(F.col("correctness") == "Accurate")
    if placed is not None and backlog is not None:
        pending = bz.pending_blasts(pending, backlog, placed).drop("origin")
    segments = bz.survey_segments(bz.valid_surveys(_t(spark, root, "surveys"), as_of))
    matched, unmatched = bz.locate_blasts(pending, segments, placed=placed)
    if earlier is not None:
        gone = matched.select("blast_id").unionByName(unmatched.select("blast_id"))
        matched = earlier.join(gone, "blast_id", "left_anti").unionByName(matched)
    matched = spark.read.parquet(catalog_io.write_snapshot(matched, f"{out}/matched"))
    unmatched = spark.read.parquet(catalog_io.write_snapshot(unmatched, f"{out}/unmatched"))
    return matched.unionByName(unmatched.drop("short_key", "exact_key"), allowMissingColumns=True)


def post_blast_seismicity(spark: SparkSession, root: str, distance_m: float = 150.0,
                          hours: float = 6.0) -> DataFrame:
    """Accepted seismic events within ``distance_m`` and ``hours`` after each
    accurately placed blast; blasts without any report zero."""
    acc = bz.match_by_chainage(_blasts(spark, root), _segments(spark, root))
    ev = _t(spark, root, "event_catalog").where(
        (F.col("status") == "accepted") & (F.col("event_type") == "seismic event")
        & F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()) \
        .select(F.col("event_id"), F.col("time_utc"), F.col("x").alias("ex"), F.col("y").alias("ey"),
                F.col("z").alias("ez"), "magnitude")
    j = bucket_band_join(acc.select("blast_id", "blast_time", "x", "y", "z"), ev, "blast_time",
                         "time_utc", 0.0, hours * 3600.0)
    j = j.where((F.col("time_utc") > F.col("blast_time"))
                & (distance3d(F.col("x"), F.col("y"), F.col("z"), F.col("ex"), F.col("ey"),
                              F.col("ez")) <= distance_m))
    agg = j.groupBy("blast_id").agg(F.count(F.lit(1)).alias("n_events"),
                                    F.max("magnitude").alias("max_magnitude"),
                                    F.min("time_utc").alias("first_event_time"))
    out = acc.select("blast_id", "blast_time").join(agg, "blast_id", "left")
    return out.select("blast_id", "blast_time",
                      F.coalesce(F.col("n_events"), F.lit(0)).cast("bigint").alias("n_events"),
                      "max_magnitude", "first_event_time")


EXTRACTS = {
    "allocations": ("time", ["allocation_id", "shift_key", "time", "location_code", "status_code", "equipment_code",
                             "operator_code"]),
    "surveys": ("excavated", ["heading", "c_from", "c_to", "to_x", "to_y", "to_z", "excavated"]),
}
"""Time column and extracted columns of each production-log and survey table."""


def read_remote_table(spark: SparkSession, root: str, since=None) -> DataFrame:
    """Extract of the production-log and survey tables from ``since`` on (default: all rows).

    Each row names its ``source_table``; columns of the other table are null. See
    :func:`minequake.sources.remote.read_table` for single tables and database sources.
    """
    parts = [read_table(spark, f"{root.rstrip('/')}/{table}.parquet", table, since, time_column, columns)
             .withColumn("source_table", F.lit(table)) for table, (time_column, columns) in EXTRACTS.items()]
    return parts[0].unionByName(parts[1], allowMissingColumns=True)

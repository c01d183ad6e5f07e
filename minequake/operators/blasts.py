"""Blast placement: production-log blasts matched to excavation surveys in four passes.

Pass 1 takes the surveyed segment whose chainage interval holds the blast;
pass 2 copies the latest accurately placed blast on the heading; pass 3
projects onto the line through the two nearest segments; pass 4 takes the
latest segment excavated on the exact heading. Each pass sees only what the
previous ones left. All joins are keyed by heading plus a chainage or time
bucket, so none compares every blast with every segment of its heading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minequake.functions.geometry import point_on_line
from minequake.functions.text import blast_id, log_heading_keys, survey_heading_keys
from minequake.operators.production import BLAST_MEASURES
from minequake.session import checkpoint_dir

MATCH_COLUMNS = ("blast_id", "blast_time", "heading", "chainage", "c_from", "c_to", "x", "y", "z",
                 "correctness")
DAY_US = 86_400_000_000


def heading_keys(log_codes: DataFrame, surveys: DataFrame) -> DataFrame:
    """Short and exact keys of production-log heading names and survey heading names."""
    log = log_codes.where(F.col("dimension") == "location").select(F.col("code").alias("name")) \
        .distinct().withColumn("side", F.lit("log")) \
        .withColumn("_k", log_heading_keys(F.col("name")))
    sv = surveys.select(F.col("heading").alias("name")).distinct().withColumn("side", F.lit("survey")) \
        .withColumn("_k", survey_heading_keys(F.col("name")))
    return log.unionByName(sv).select("side", "name", F.col("_k.short_key").alias("short_key"),
                                      F.col("_k.exact_key").alias("exact_key"))


def blasts(location_measures: DataFrame, allocations: DataFrame, measures: DataFrame) -> DataFrame:
    """Blasts from the log: one per heading and time of an advance row, as :func:`describe_blasts` returns them."""
    b = location_measures.where(F.col("measure_code").isin(*BLAST_MEASURES)
                                & F.col("location_code").isNotNull()) \
        .select(F.col("location_code").alias("heading"), F.col("time").alias("blast_time"))
    return describe_blasts(b, allocations, measures)


def describe_blasts(b: DataFrame, allocations: DataFrame, measures: DataFrame) -> DataFrame:
    """Distinct blasts (``heading``, ``blast_time``) with the heading's greatest
    non-null chainage at or before them, keys and blast id.

    The chainage is an as-of maximum: chainage rows and blast rows of a heading
    are sorted together and a running maximum is read at each blast.
    """
    ch = measures.where((F.col("measure_code") == "CHAINAGE") & F.col("value").isNotNull()) \
        .join(allocations.where(F.col("location_code").isNotNull()), "allocation_id") \
        .select(F.col("location_code").alias("heading"), F.col("time").alias("blast_time"),
                F.col("value").alias("_c"), F.lit(0).alias("_k"))
    u = b.select("heading", "blast_time").distinct().select("heading", "blast_time", F.lit(None).cast("double").alias("_c"),
                                                            F.lit(1).alias("_k")).unionByName(ch)
    w = Window.partitionBy("heading").orderBy(F.unix_micros("blast_time")) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    u = u.withColumn("chainage", F.max("_c").over(w)).where(F.col("_k") == 1)
    keys = log_heading_keys(F.col("heading"))
    return u.select(blast_id(F.col("blast_time"), F.col("heading")).alias("blast_id"), "blast_time",
                    "heading", "chainage", keys["short_key"].alias("short_key"),
                    keys["exact_key"].alias("exact_key"))


def survey_segments(surveys: DataFrame) -> DataFrame:
    """Surveyed segments with keys; segments without an end point are skipped."""
    k = survey_heading_keys(F.col("heading"))
    return surveys.where(F.col("to_x").isNotNull() & F.col("to_y").isNotNull()
                         & F.col("to_z").isNotNull()) \
        .select(k["short_key"].alias("short_key"), k["exact_key"].alias("exact_key"),
                F.col("heading").alias("survey_heading"), "c_from", "c_to", "from_x", "from_y",
                "from_z", "to_x", "to_y", "to_z", "excavated")


def _out(df: DataFrame, correctness: str) -> DataFrame:
    return df.withColumn("correctness", F.lit(correctness)).select(*MATCH_COLUMNS)


def match_by_chainage(bl: DataFrame, segments: DataFrame, bucket_m: float = 10.0) -> DataFrame:
    """Pass 1: the segment with the blast's short key and ``c_from <= m < c_to``
    (smallest ``c_to``, then ``c_from``, then end point, wins); ``Accurate``.

    Segments are keyed by chainage bucket, each copied into the buckets its
    interval covers, so the join is on (key, bucket) plus a residual.
    """
    seg = segments.where(F.col("c_to") > F.col("c_from")).withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col("c_from") / bucket_m).cast("bigint"),
                                        F.floor(F.col("c_to") / bucket_m).cast("bigint"))))
    b = bl.where(F.col("chainage").isNotNull()) \
        .withColumn("_bucket", F.floor(F.col("chainage") / bucket_m).cast("bigint"))
    j = b.join(seg.drop("exact_key"), ["short_key", "_bucket"]) \
        .where((F.col("c_from") <= F.col("chainage")) & (F.col("chainage") < F.col("c_to")))
    best = j.groupBy("blast_id").agg(F.min_by(
        F.struct("blast_time", "heading", "chainage", "c_from", "c_to", F.col("to_x").alias("x"),
                 F.col("to_y").alias("y"), F.col("to_z").alias("z")),
        F.struct("c_to", "c_from", "to_x", "to_y", "to_z")).alias("_b"))
    return _out(best.select("blast_id", "_b.*"), "Accurate")


def match_by_previous_blast(bl: DataFrame, accurate: DataFrame, days: float = 14.0) -> DataFrame:
    """Pass 2: the latest pass-1 blast on the same raw heading strictly earlier and
    less than ``days`` before; its position, ``Approximate``."""
    left = bl.join(accurate.select("blast_id"), "blast_id", "left_anti")
    ref = accurate.select("heading", "blast_time", F.struct("blast_time", "x", "y", "z").alias("_p"),
                          F.lit(0).alias("_k"))
    u = left.select("heading", "blast_time", F.lit(None).cast(ref.schema["_p"].dataType).alias("_p"),
                    F.lit(1).alias("_k"), "blast_id", "chainage")
    u = u.unionByName(ref, allowMissingColumns=True)
    w = Window.partitionBy("heading").orderBy(F.unix_micros("blast_time")) \
        .rangeBetween(Window.unboundedPreceding, -1)
    u = u.withColumn("_prev", F.last("_p", ignorenulls=True).over(w)).where(F.col("_k") == 1)
    dt = F.unix_micros("blast_time") - F.unix_micros(F.col("_prev.blast_time"))
    ok = u.where(F.col("_prev").isNotNull() & (dt > 0) & (dt < int(days * DAY_US)))
    res = ok.select("blast_id", "blast_time", "heading", "chainage",
                    F.lit(None).cast("double").alias("c_from"), F.lit(None).cast("double").alias("c_to"),
                    F.col("_prev.x").alias("x"), F.col("_prev.y").alias("y"), F.col("_prev.z").alias("z"))
    return _out(res, "Approximate")


def match_by_projection(bl: DataFrame, segments: DataFrame, chainage_range: float = 30.0,
                        legacy: bool = False) -> DataFrame:
    """Pass 3: the blast placed on the line through its two nearest segments by
    ``|m - c_to| < chainage_range`` (one candidate: its own two ends)."""
    r = chainage_range
    b = bl.where(F.col("chainage").isNotNull() & (F.col("chainage") >= 0)) \
        .withColumn("_bucket", F.explode(F.sequence(
            F.floor((F.col("chainage") - r) / r).cast("bigint"),
            F.floor((F.col("chainage") + r) / r).cast("bigint"))))
    seg = segments.withColumn("_bucket", F.floor(F.col("c_to") / r).cast("bigint"))
    j = b.join(seg.drop("exact_key"), ["short_key", "_bucket"]) \
        .where(F.abs(F.col("chainage") - F.col("c_to")) < r)
    w = Window.partitionBy("blast_id").orderBy(F.abs(F.col("chainage") - F.col("c_to")), "c_to",
                                               "c_from", "to_x", "to_y", "to_z")
    j = j.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= 2)
    seg_s = F.struct("c_from", "c_to", "from_x", "from_y", "from_z", "to_x", "to_y", "to_z")
    g = j.groupBy("blast_id", "blast_time", "heading", "chainage").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(seg_s, F.when(F.col("_rank") == 1, 1).otherwise(0)).alias("_s1"),
        F.max_by(seg_s, F.when(F.col("_rank") == 2, 1).otherwise(0)).alias("_s2"))
    two = F.col("_n") >= 2
    p1 = (F.col("_s1.to_x"), F.col("_s1.to_y"), F.col("_s1.to_z"))
    p2 = (F.when(two, F.col("_s2.to_x")).otherwise(F.col("_s1.from_x")),
          F.when(two, F.col("_s2.to_y")).otherwise(F.col("_s1.from_y")),
          F.when(two, F.col("_s2.to_z")).otherwise(F.col("_s1.from_z")))
    m1 = F.col("_s1.c_to")
    m2 = F.when(two, F.col("_s2.c_to")).otherwise(F.col("_s1.c_from"))
    coincident = (p1[0] == p2[0]) & (p1[1] == p2[1]) & (p1[2] == p2[2])
    pos = F.when(~coincident & (m1 != m2),
                 point_on_line(p1, p2, m1, m2, F.col("chainage"), legacy=legacy))
    g = g.withColumn("_pos", pos).where(F.col("_pos").isNotNull())
    res = g.select("blast_id", "blast_time", "heading", "chainage",
                   F.lit(None).cast("double").alias("c_from"), F.lit(None).cast("double").alias("c_to"),
                   F.col("_pos.x").alias("x"), F.col("_pos.y").alias("y"), F.col("_pos.z").alias("z"))
    return _out(res, "Approximate")


def match_by_survey_date(bl: DataFrame, segments: DataFrame, days: float = 14.0) -> DataFrame:
    """Pass 4: the latest segment excavated on the blast's exact key strictly before
    it and less than ``days`` earlier (ties: greatest ``c_to``); its end point."""
    seg = segments.where(F.col("excavated").isNotNull()).groupBy("exact_key", "excavated").agg(
        F.max_by(F.struct("to_x", "to_y", "to_z"), F.col("c_to")).alias("_p"))
    ref = seg.select(F.col("exact_key").alias("_key"), F.col("excavated").alias("_t"),
                     F.struct(F.col("excavated").alias("e"), "_p.*").alias("_p"), F.lit(0).alias("_k"))
    u = bl.select(F.col("exact_key").alias("_key"), F.col("blast_time").alias("_t"),
                  F.lit(None).cast(ref.schema["_p"].dataType).alias("_p"), F.lit(1).alias("_k"),
                  "blast_id", "blast_time", "heading", "chainage")
    u = u.unionByName(ref, allowMissingColumns=True)
    w = Window.partitionBy("_key").orderBy(F.unix_micros("_t")).rangeBetween(Window.unboundedPreceding, -1)
    u = u.withColumn("_prev", F.last("_p", ignorenulls=True).over(w)).where(F.col("_k") == 1)
    dt = F.unix_micros("blast_time") - F.unix_micros(F.col("_prev.e"))
    ok = u.where(F.col("_prev").isNotNull() & (dt > 0) & (dt < int(days * DAY_US)))
    res = ok.select("blast_id", "blast_time", "heading", "chainage",
                    F.lit(None).cast("double").alias("c_from"), F.lit(None).cast("double").alias("c_to"),
                    F.col("_prev.to_x").alias("x"), F.col("_prev.to_y").alias("y"),
                    F.col("_prev.to_z").alias("z"))
    return _out(res, "Approximate")


def locate_blasts(bl: DataFrame, segments: DataFrame, days_previous: float = 14.0,
                  chainage_range: float = 30.0, days_survey: float = 14.0,
                  legacy: bool = False, placed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Runs the four passes, each on the previous leftovers; each is computed once and checkpointed.

    ``placed`` holds accurately placed blasts of earlier runs, which pass 2 may copy too.
    Returns ``(matched, unmatched)``: matched rows from all passes, and the
    blasts no pass placed.
    """
    checkpoint_dir(bl.sparkSession)
    bl, segments = bl.checkpoint(), segments.checkpoint()
    matched = match_by_chainage(bl, segments).checkpoint()
    accurate = matched if placed is None else matched.unionByName(placed.select(*MATCH_COLUMNS))
    left = bl.join(matched.select("blast_id"), "blast_id", "left_anti")
    for place in (lambda b: match_by_previous_blast(b, accurate, days_previous),
                  lambda b: match_by_projection(b, segments, chainage_range, legacy),
                  lambda b: match_by_survey_date(b, segments, days_survey)):
        found = place(left).checkpoint()
        matched = matched.unionByName(found)
        left = left.join(found.select("blast_id"), "blast_id", "left_anti")
    return matched, left


def pending_blasts(new: DataFrame, backlog: DataFrame, accurate: DataFrame) -> DataFrame:
    """New blasts plus the unmatched backlog, the new row winning on a repeated id,
    minus blasts already placed accurately."""
    n = new.withColumn("origin", F.lit("new")).withColumn("_rank", F.lit(0))
    b = backlog.withColumn("origin", F.lit("backlog")).withColumn("_rank", F.lit(1))
    u = n.unionByName(b, allowMissingColumns=True)
    best = u.groupBy("blast_id").agg(F.min_by(F.struct(*[c for c in u.columns if c != "blast_id"]),
                                              F.col("_rank")).alias("_b"))
    best = best.select("blast_id", "_b.*").drop("_rank")
    return best.join(accurate.select("blast_id"), "blast_id", "left_anti")


def valid_surveys(surveys: DataFrame, as_of, days_old: float = 60.0,
                  box=((1000.0, 2600.0), (2000.0, 3300.0))) -> DataFrame:
    """Segments whose end point lies strictly inside an x/y box and that were
    excavated strictly after ``as_of - days_old``."""
    (x0, x1), (y0, y1) = box
    cut = F.lit(as_of).cast("timestamp") - F.expr(f"make_dt_interval({int(days_old)}, 0, 0, 0)")
    return surveys.where((F.col("to_x") > x0) & (F.col("to_x") < x1) & (F.col("to_y") > y0)
                         & (F.col("to_y") < y1) & (F.col("excavated") > cut))

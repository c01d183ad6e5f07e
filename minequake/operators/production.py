"""Production-log operators: decoding, drilling cycles and their summaries.

A heading is a tunnel being driven; a cycle is one drill, charge and blast
round on it. Nearly every step is keyed by heading, so the windows below are
partitioned by heading and ordered by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minequake import SITE_TZ
from minequake.functions.time import to_local

DRILLING_STATUS = "drl"
GAP_HOURS = 15.0
BLAST_MEASURES = ("FULL_ROUND", "STRIP", "SAFETY_BAY")
"""Advance measures of a blast, in metres."""


def dimension(log_codes: DataFrame, name: str) -> DataFrame:
    """One row per code of a log dimension, with the description trimmed."""
    return log_codes.where(F.col("dimension") == name) \
        .select("code", F.trim(F.col("description")).alias("description"), "parent_code") \
        .dropDuplicates(["code"])


def measure_rows(allocations: DataFrame, measures: DataFrame) -> DataFrame:
    """Measure facts with their allocation's shift, time, heading, status, equipment
    and operator (inner join on ``allocation_id``; repeated rows stay)."""
    return measures.join(allocations, "allocation_id")


def decode_activity(allocations: DataFrame, measures: DataFrame, log_codes: DataFrame,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Facts decoded into names: location, status (matched in lower case), equipment,
    its model and function, operator and measure. A row failing a lookup drops out.
    ``keep`` names code columns to return besides the names.

    Dimensions are small and deduplicated; Spark broadcasts them when their
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    rows = measure_rows(allocations, measures)
    loc = dimension(log_codes, "location").select(F.col("code").alias("location_code"),
                                                  F.col("description").alias("heading"))
    status = dimension(log_codes, "status").select(F.lower("code").alias("_status_key"),
                                                   F.col("description").alias("status"))
    equip = dimension(log_codes, "equipment").select(F.col("code").alias("equipment_code"),
                                                     F.col("description").alias("equipment"),
                                                     F.col("parent_code").alias("_model_code"))
    model = dimension(log_codes, "model").select(F.col("code").alias("_model_code"),
                                                 F.col("description").alias("model"),
                                                 F.col("parent_code").alias("_function_code"))
    func = dimension(log_codes, "function").select(F.col("code").alias("_function_code"),
                                                   F.col("description").alias("function"))
    oper = dimension(log_codes, "operator").select(F.col("code").alias("operator_code"),
                                                   F.col("description").alias("operator"))
    meas = dimension(log_codes, "measure").select(F.col("code").alias("measure_code"),
                                                  F.col("description").alias("measure"))
    out = (rows.join(loc, "location_code")
           .withColumn("_status_key", F.lower("status_code")).join(status, "_status_key")
           .join(equip, "equipment_code").join(model, "_model_code").join(func, "_function_code")
           .join(oper, "operator_code").join(meas, "measure_code"))
    return out.select("allocation_id", "shift_key", "time", "heading", "status", "equipment",
                      "model", "function", "operator", "measure", "value", *keep)


def coded_activity(allocations: DataFrame, measures: DataFrame, log_codes: DataFrame) -> DataFrame:
    """The rows of :func:`decode_activity` with codes instead of names, plus the
    function code reached through equipment and model."""
    rows = measure_rows(allocations, measures)
    keys = {d: dimension(log_codes, d) for d in ("location", "status", "equipment", "model",
                                                 "function", "operator", "measure")}
    out = (rows.join(keys["location"].select(F.col("code").alias("location_code")), "location_code")
           .join(keys["status"].select(F.lower("code").alias("_sk")),
                 F.lower(F.col("status_code")) == F.col("_sk")).drop("_sk")
           .join(keys["equipment"].select(F.col("code").alias("equipment_code"),
                                          F.col("parent_code").alias("_model_code")),
                 "equipment_code")
           .join(keys["model"].select(F.col("code").alias("_model_code"),
                                      F.col("parent_code").alias("function_code")), "_model_code")
           .join(keys["function"].select(F.col("code").alias("function_code")), "function_code")
           .join(keys["operator"].select(F.col("code").alias("operator_code")), "operator_code")
           .join(keys["measure"].select(F.col("code").alias("measure_code")), "measure_code"))
    return out.select("allocation_id", "time", "location_code", "status_code", "function_code",
                      "equipment_code", "measure_code", "value")


def _ci_in(col, values):
    return F.coalesce(F.lower(col).isin(*[v.lower() for v in values]), F.lit(False))


def _ci_not_in(col, values):
    return F.coalesce(~F.lower(col).isin(*[v.lower() for v in values]), F.lit(True))


def select_activity(activity: DataFrame, status_in=None, function_not_in=None,
                    equipment_not_in=None, measure_in=None, since=None) -> DataFrame:
    """Include and exclude lists on status, function, equipment and measure codes,
    ignoring case. A null code fails an include list and passes an exclude list."""
    cond = F.lit(True)
    if status_in is not None:
        cond = cond & _ci_in(F.col("status_code"), status_in)
    if function_not_in is not None:
        cond = cond & _ci_not_in(F.col("function_code"), function_not_in)
    if equipment_not_in is not None:
        cond = cond & _ci_not_in(F.col("equipment_code"), equipment_not_in)
    if measure_in is not None:
        cond = cond & _ci_in(F.col("measure_code"), measure_in)
    if since is not None:
        cond = cond & (F.col("time") >= F.lit(since).cast("timestamp"))
    return activity.where(cond)


def drilling_rows(allocations: DataFrame) -> DataFrame:
    """Allocations with the drilling status in any case and a heading."""
    return allocations.where((F.lower("status_code") == DRILLING_STATUS)
                             & F.col("location_code").isNotNull())


def dedupe_activity(allocations: DataFrame) -> DataFrame:
    """One drilling record per heading and time: the smallest allocation id.

    ``min_by`` aggregates map-side, so a heading with many records at one time
    does not gather them into one task before reducing.
    """
    d = drilling_rows(allocations)
    best = d.groupBy("location_code", "time").agg(
        F.min_by(F.struct("allocation_id", "equipment_code"), F.col("allocation_id")).alias("_b"))
    return best.select(F.col("_b.allocation_id").alias("allocation_id"),
                       F.col("location_code").alias("heading"), "time",
                       F.col("_b.equipment_code").alias("equipment_code"))


def cycle_bounds(allocations: DataFrame, as_of=None, gap_hours: float = GAP_HOURS) -> DataFrame:
    """Cycles per heading: a drilling row starts one unless the heading's previous
    drilling row is under ``gap_hours`` earlier; a cycle ends at the next start and
    the last one at ``as_of`` (``Last Cycle``; the others are ``Past``)."""
    d = drilling_rows(allocations).select(F.col("location_code").alias("heading"), "time") \
        .distinct()
    w = Window.partitionBy("heading").orderBy("time")
    gap = int(gap_hours * 3600 * 1e6)
    prev = F.lag("time").over(w)
    d = d.withColumn("_start", prev.isNull() | ((F.unix_micros("time") - F.unix_micros(prev)) >= gap))
    starts = d.where("_start").select("heading", F.col("time").alias("start_time"))
    ws = Window.partitionBy("heading").orderBy("start_time")
    nxt = F.lead("start_time").over(ws)
    as_of_col = F.lit(as_of).cast("timestamp") if as_of is not None else F.lit(None).cast("timestamp")
    return starts.select("heading", "start_time", F.coalesce(nxt, as_of_col).alias("end_time"),
                         F.when(nxt.isNull(), F.lit("Last Cycle")).otherwise(F.lit("Past"))
                         .alias("last_cycle"))


def assign_to_cycles(rows: DataFrame, cycles: DataFrame, heading_col: str = "location_code",
                     time_col: str = "time") -> DataFrame:
    """Tag each row with the cycle of its heading whose ``[start_time, end_time)`` holds it.

    Cycles of a heading are contiguous, so the cycle of a row is the latest
    start at or before it: one sort per heading, no cycle-by-row pairs. Rows
    outside every cycle get null ``start_time``/``end_time``.
    """
    cols = rows.columns
    r = rows.select(F.col(heading_col).alias("_h"), F.col(time_col).alias("_t"), F.lit(1).alias("_k"),
                    F.struct(*[F.col(c) for c in cols]).alias("_row"),
                    F.lit(None).cast("timestamp").alias("_s"), F.lit(None).cast("timestamp").alias("_e"))
    c = cycles.select(F.col("heading").alias("_h"), F.col("start_time").alias("_t"),
                      F.lit(0).alias("_k"), F.lit(None).cast(r.schema["_row"].dataType).alias("_row"),
                      F.col("start_time").alias("_s"), F.col("end_time").alias("_e"))
    u = r.unionByName(c)
    w = Window.partitionBy("_h").orderBy("_t", "_k").rowsBetween(Window.unboundedPreceding,
                                                                 Window.currentRow)
    u = u.withColumn("_cs", F.last("_s", ignorenulls=True).over(w)) \
        .withColumn("_ce", F.last("_e", ignorenulls=True).over(w))
    u = u.where(F.col("_k") == 1)
    inside = F.col("_cs").isNotNull() & (F.col("_t") < F.col("_ce"))
    return u.select(*[F.col(f"_row.{c}").alias(c) for c in cols],
                    F.when(inside, F.col("_cs")).alias("start_time"),
                    F.when(inside, F.col("_ce")).alias("end_time"))


def cycle_status(cycles: DataFrame, location_measures: DataFrame) -> DataFrame:
    """Advance sums and counts per cycle and its status: ``Strip``, ``Not completed``
    or ``Full`` (first match wins)."""
    lm = location_measures.where(F.col("location_code").isNotNull()) \
        .select("location_code", "time", "measure_code", "value")
    tagged = assign_to_cycles(lm, cycles).where(F.col("start_time").isNotNull())

    def pair(code, name, count_name):
        is_code = F.col("measure_code") == code
        return [F.coalesce(F.sum(F.when(is_code, F.col("value"))), F.lit(0.0)).alias(name),
                F.count(F.when(is_code, F.col("value"))).alias(count_name)]

    agg = tagged.groupBy(F.col("location_code").alias("heading"), "start_time").agg(
        *pair("FULL_ROUND", "full_round", "full_round_count"),
        *pair("STRIP", "strip_round", "strip_count"),
        *pair("SAFETY_BAY", "safety_bay", "safety_bay_count"))
    out = cycles.join(agg, ["heading", "start_time"], "left").fillna(
        0, subset=["full_round", "full_round_count", "strip_round", "strip_count", "safety_bay",
                   "safety_bay_count"])
    later = Window.partitionBy("heading").orderBy("start_time")
    has_later = F.lead("start_time").over(later).isNotNull()
    strip = (F.col("full_round_count") == 0) & (
        ((F.col("strip_count") > 0) & (F.col("strip_round") == 0)) | (F.col("safety_bay_count") > 0))
    not_completed = (F.col("last_cycle") == "Past") & (F.col("full_round_count") == 0) \
        & (F.col("strip_count") == 0) & (F.col("safety_bay_count") == 0) & has_later
    return out.withColumn("cycle_status", F.when(strip, "Strip").when(not_completed, "Not completed")
                          .otherwise("Full"))


def fired_cycles(cycles: DataFrame, location_measures: DataFrame, as_of) -> DataFrame:
    """Cycles with a blast (earliest location-measure row inside the cycle) at or
    before ``as_of``; cycles without one drop out."""
    lm = location_measures.where(F.col("location_code").isNotNull()).select("location_code", "time")
    tagged = assign_to_cycles(lm, cycles).where(F.col("start_time").isNotNull())
    bt = tagged.groupBy(F.col("location_code").alias("heading"), "start_time") \
        .agg(F.min("time").alias("blast_time"))
    out = cycles.join(bt, ["heading", "start_time"])
    return out.where(F.col("blast_time") <= F.lit(as_of).cast("timestamp"))


def fill_chainage(allocations: DataFrame, measures: DataFrame) -> DataFrame:
    """Chainage per drilling record; a null takes the heading's running maximum (and,
    separately, minimum) of non-null chainages at or before its time."""
    ch = measures.where(F.col("measure_code") == "CHAINAGE").distinct()
    rows = ch.join(allocations.where(F.col("location_code").isNotNull()), "allocation_id") \
        .select("allocation_id", F.col("location_code").alias("heading"), "time",
                F.col("value").alias("chainage"))
    w = Window.partitionBy("heading").orderBy(F.unix_micros("time")) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select("allocation_id", "heading", "time", "chainage",
                       F.coalesce(F.col("chainage"), F.max("chainage").over(w)).alias("max_chainage"),
                       F.coalesce(F.col("chainage"), F.min("chainage").over(w)).alias("min_chainage"))


def union_measures(allocations: DataFrame, measures: DataFrame,
                   location_measures: DataFrame) -> DataFrame:
    """Equipment measure rows and location measure rows in one table; the latter as
    function ``Blast`` with the drilling status and no operator."""
    eq = measure_rows(allocations, measures).select(
        F.lit("equipment").alias("source"), "shift_key", "time", "location_code", "status_code",
        "operator_code", F.lit(None).cast("string").alias("function"), "measure_code", "value")
    loc = location_measures.select(
        F.lit("location").alias("source"), "shift_key", "time", "location_code",
        F.lit("DRL").alias("status_code"), F.lit(None).cast("string").alias("operator_code"),
        F.lit("Blast").alias("function"), "measure_code", "value")
    return eq.unionByName(loc)


def attach_measures(cycles: DataFrame, allocations: DataFrame, measures: DataFrame) -> DataFrame:
    """Each cycle with the measure rows of its heading inside its interval; a cycle
    without any keeps one row of nulls."""
    rows = measure_rows(allocations, measures).where(F.col("location_code").isNotNull()) \
        .select("allocation_id", "time", "location_code", "measure_code", "value")
    tagged = assign_to_cycles(rows, cycles).where(F.col("start_time").isNotNull()) \
        .select(F.col("location_code").alias("heading"), "start_time", "allocation_id", "time",
                "measure_code", "value")
    out = cycles.join(tagged, ["heading", "start_time"], "left")
    return out.select("heading", "start_time", "end_time", "allocation_id", "time", "measure_code",
                      "value")


def heading_advance_report(location_measures: DataFrame, allocations: DataFrame,
                           measures: DataFrame, tz: str = SITE_TZ) -> DataFrame:
    """Monthly (site calendar) rounds by kind, metres advanced and explosive per heading."""
    def month(t):
        return F.trunc(F.to_date(to_local(t, tz)), "month")

    lm = location_measures.where(F.col("location_code").isNotNull())
    adv = lm.groupBy(F.col("location_code").alias("heading"), month(F.col("time")).alias("month")) \
        .agg(F.count(F.when(F.col("measure_code") == "FULL_ROUND", F.col("value"))).alias("full_rounds"),
             F.count(F.when(F.col("measure_code") == "STRIP", F.col("value"))).alias("strips"),
             F.count(F.when(F.col("measure_code") == "SAFETY_BAY", F.col("value"))).alias("safety_bays"),
             F.sum(F.when(F.col("measure_code").isin(*BLAST_MEASURES), F.col("value"))).alias("advance_m"))
    ex = measures.where(F.col("measure_code") == "EXPLOSIVE_KG").distinct() \
        .join(allocations.where(F.col("location_code").isNotNull()), "allocation_id") \
        .groupBy(F.col("location_code").alias("heading"), month(F.col("time")).alias("month")) \
        .agg(F.sum("value").alias("explosive_kg"))
    out = adv.join(ex, ["heading", "month"], "full_outer")
    return out.select("heading", "month",
                      F.coalesce("full_rounds", F.lit(0)).cast("bigint").alias("full_rounds"),
                      F.coalesce("strips", F.lit(0)).cast("bigint").alias("strips"),
                      F.coalesce("safety_bays", F.lit(0)).cast("bigint").alias("safety_bays"),
                      F.coalesce("advance_m", F.lit(0.0)).alias("advance_m"),
                      F.coalesce("explosive_kg", F.lit(0.0)).alias("explosive_kg"))



def cycle_summary(cycles: DataFrame, activity: DataFrame, location_measures: DataFrame,
                  drill_functions=("drill", "bolt bore"), drill_statuses=("drilling",
                                                                          "low operation"),
                  charge_function="charging", charge_status="charging") -> DataFrame:
    """Per cycle: chainage, charge hours, holes, explosive, advances by kind, blast
    time and status.

    ``activity`` is :func:`decode_activity` output with ``location_code``, which cycles
    carry as their heading; label lists compare in lower case.
    """
    rows = activity.select("location_code", "time", "shift_key",
                           F.lower("function").alias("_f"), F.lower("status").alias("_s"),
                           "measure", "value", "allocation_id")
    tagged = assign_to_cycles(rows, cycles).where(F.col("start_time").isNotNull())
    is_drill = F.col("_f").isin(*drill_functions) & F.col("_s").isin(*drill_statuses)
    is_charge = (F.col("_f") == charge_function) & (F.col("_s") == charge_status)
    m = F.col("measure")
    agg = tagged.groupBy(F.col("location_code").alias("heading"), "start_time").agg(
        F.max(F.when(is_drill & (m == "Face chainage m"), F.col("value"))).alias("chainage"),
        (F.coalesce(F.sum(F.when(is_charge & (m == "Task seconds"), F.col("value"))), F.lit(0.0))
         / 3600.0).cast("decimal(30,1)").alias("charge_hours"),
        F.coalesce(F.sum(F.when(is_charge & m.startswith("Charged holes"), F.col("value"))),
                   F.lit(0.0)).alias("holes"),
        F.coalesce(F.sum(F.when(is_charge & (m == "Explosive charged kg"), F.col("value"))),
                   F.lit(0.0)).alias("explosive"),
        F.min("shift_key").alias("shift_key"))
    status = cycle_status(cycles, location_measures)
    lm = location_measures.where(F.col("location_code").isNotNull()).select("location_code", "time")
    bt = assign_to_cycles(lm, cycles).where(F.col("start_time").isNotNull()) \
        .groupBy(F.col("location_code").alias("heading"), "start_time") \
        .agg(F.min("time").alias("blast_time"))
    out = status.join(agg, ["heading", "start_time"], "left").join(bt, ["heading", "start_time"],
                                                                   "left")
    from minequake.functions.text import shift_id
    return out.withColumn("shift_id", shift_id(F.col("shift_key"))).drop("shift_key")

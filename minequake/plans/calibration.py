"""Calibration jobs: how analyst picks compare with what models and automatic picks say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minequake.functions.geometry import distance3d
from minequake.operators import events as ev
from minequake.operators import travel_times as tt
from minequake.operators.grid import checked_broadcast
from minequake.tables import load


def _analyst_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals of reviewed events with the time and place of the preferred origin."""
    current = ev.current_versions(load(spark, root, "quake_events").drop("magnitudes", "class_scores", "signal_score"))
    reviewed = current.where(ev.is_reviewed(current))
    origin = ev.preferred_origin(reviewed)
    places = reviewed.select("event_id", *(origin[c].alias(c) for c in ("time", "x", "y", "z")))
    return ev.resolve_arrivals(reviewed).select("event_id", "sensor", "phase", "pick_time").join(places, "event_id")


def station_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Travel-time correction per sensor and phase, from analyst picks against the supplied travel-time grids."""
    grids = tt.supplied_grids(load(spark, root, "velocity_models"))
    return tt.station_corrections(tt.with_grid_time(_analyst_arrivals(spark, root), grids))


def velocity_calibration(spark: SparkSession, root: str) -> DataFrame:
    """P and S speeds measured from analyst picks for the period of each velocity model.

    Within an event, the slope of distance over pick time is a speed that needs no origin time. A change that
    lasts tells that a new model is due.
    """
    sensors = load(spark, root, "sensors").select("sensor", *(F.col(c).alias(f"s{c}") for c in "xyz"))
    models = load(spark, root, "velocity_models").select("model_id", "valid_from", "valid_to", "vp", "vs")
    arrivals = _analyst_arrivals(spark, root).where("phase in ('P', 'S') and pick_time is not null").join(checked_broadcast(sensors), "sensor")
    distance = distance3d(F.col("x"), F.col("y"), F.col("z"), F.col("sx"), F.col("sy"), F.col("sz"))
    arrivals = arrivals.withColumn("d", distance).where("d is not null")
    valid = (F.col("valid_from") <= F.col("time")) & (F.col("valid_to").isNull() | (F.col("time") < F.col("valid_to")))
    newest = F.max_by(F.struct("model_id", "vp", "vs"), F.struct("valid_from", "model_id")).alias("model")
    periods = arrivals.select("event_id", "time").distinct().join(checked_broadcast(models), valid).groupBy("event_id").agg(newest)

    # Sums of one event's arrivals from its first pick on; its means are taken off afterwards.
    first = arrivals.groupBy("event_id").agg(F.min("pick_time").alias("first_pick"))
    arrivals = arrivals.join(first, "event_id").withColumn("t", (F.unix_micros("pick_time") - F.unix_micros("first_pick")) / 1e6)
    per_event = arrivals.groupBy("event_id", "phase").agg(
        F.count("*").alias("n"), (F.var_pop("d") * F.count("*")).alias("dd"), (F.covar_pop("d", "t") * F.count("*")).alias("dt")).where("n > 1")
    sums = per_event.join(periods, "event_id").groupBy("model", "phase").agg(
        F.count("*").alias("n_events"), F.sum("n").alias("n_arrivals"), F.sum("dd").alias("dd"), F.sum("dt").alias("dt"))
    speed = F.when(F.col("dt") > 0, F.col("dd") / F.col("dt"))
    model_speed = F.when(F.col("phase") == "P", F.col("model.vp")).otherwise(F.col("model.vs"))
    return sums.select("model.model_id", "phase", "n_events", "n_arrivals", speed.alias("speed"), model_speed.alias("model_speed"),
                       (speed / model_speed - 1).alias("change"))

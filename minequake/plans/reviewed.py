"""Jobs around analyst picks: new solutions from edited picks, and how far automatic picks lie from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minequake.functions.geometry import distance3d
from minequake.operators import catalog as cat
from minequake.operators import characterize as ch
from minequake.operators import events as ev
from minequake.operators import grid as gr
from minequake.plans.characterize import event_results, pick_phases
from minequake.plans.events import arrivals_by_sensor, straight_rays
from minequake.session import scratch_path, written
from minequake.sources import catalog_io
from minequake.tables import load

RESULTS = ("seismic_moment", "magnitude", "corner_frequency", "energy_p", "energy_s", "energy", "potency",
           "static_stress_drop", "apparent_stress")


def _reviewed(spark: SparkSession, root: str) -> DataFrame:
    current = ev.current_versions(load(spark, root, "quake_events"))
    return current.where(ev.is_reviewed(current))


def _positions(sensors: DataFrame) -> DataFrame:
    return gr.checked_broadcast(sensors.select("sensor", *(F.col(c).alias(f"s{c}") for c in "xyz")))


def recharacterize_reviewed_events(spark: SparkSession, root: str, store: str | None = None, grid: gr.Grid = gr.Grid(),
                                   vp: float = gr.VP, vs: float = gr.VS, min_picks: int = 4) -> DataFrame:
    """New place, time, source parameters and mechanism of reviewed events, from the analyst's picks as they stand.

    Only picks that the preferred origin refers to count. An event needs ``min_picks`` of them on known sensors; what its
    waveforms cannot give is null. Each run adds a snapshot below ``store``: ``quake_events`` holds a newer version of
    each event, with the new origin and magnitude appended and preferred, and ``rays`` its P and S rays to every sensor.
    """
    store = store or scratch_path(spark, "reviewed-events")
    sensors = load(spark, root, "sensors")
    reviewed = written(_reviewed(spark, root), "reviewed")
    arrivals = ev.resolve_arrivals(reviewed).join(_positions(sensors), "sensor", "left")
    usable = arrivals.where("sx is not null and pick_time is not null and phase in ('P', 'S')")
    picks = usable.select("event_id", "phase", F.unix_micros("pick_time").alias("pick_us"), "sx", "sy", "sz")
    found = gr.grid_search_picks(picks, grid, vp, vs, min_picks).join(picks.groupBy("event_id").agg(F.count("*").alias("n_picks")), "event_id")
    found = written(found.select("event_id", "n_picks", "x", "y", "z", "origin_time"), "relocated")
    origins = found.select("event_id", *(F.col(c).alias(f"o{c}") for c in "xyz"))

    # Measures and results each feed several later steps, so they are computed once and stored.
    measures = written(ch.measure_arrivals(load(spark, root, "event_traces").where("kind = 'fixed'"),
                                           usable.join(origins, "event_id", "left_semi").select("event_id", "sensor", "arrival_id", "phase", "pick_time"),
                                           origins, sensors), "measures")
    solved = found.join(event_results(measures, origins, sensors, vp, vs), "event_id", "left").withColumnRenamed("moment_magnitude", "magnitude")
    solved = written(solved, "results")
    solved = solved.join(cat.source_parameters(solved, vs=vs), "event_id")
    solved = written(solved.select("event_id", "n_picks", "x", "y", "z", "origin_time", *RESULTS, "strike", "dip", "rake"), "solved")

    rays = straight_rays(ev.with_preferred(reviewed).join(origins, "event_id").select("event_id", "ox", "oy", "oz", arrivals_by_sensor().alias("_arr")), sensors)
    catalog_io.write_tables({"quake_events": _new_versions(reviewed, arrivals, solved, vp, vs), "rays": rays}, store)
    return solved


def _new_versions(events: DataFrame, arrivals: DataFrame, solved: DataFrame, vp: float, vs: float) -> DataFrame:
    """Versions of ``events`` whose preferred origin and magnitude are the solved ones; a second solution replaces the first."""
    types = {c: events.schema[c].dataType.elementType for c in ("origins", "magnitudes")}
    length = distance3d(*(F.col(c) for c in ("x", "y", "z", "sx", "sy", "sz")))
    travel = length / F.when(F.col("phase") == "P", F.lit(vp)).otherwise(F.lit(vs))
    late = (F.unix_micros("pick_time") - F.unix_micros("origin_time")) / 1e6 - travel
    kept = (arrivals.drop("distance", "time_residual").join(solved.select("event_id", "x", "y", "z", "origin_time"), "event_id").groupBy("event_id")
            .agg(F.array_sort(F.collect_list(F.struct("position", "arrival_id", "pick_id", "phase", length.alias("d"), late.alias("r")))).alias("_a")))
    name = F.concat(F.lit("relocated-"), "event_id")
    arrivals_now = F.transform("_a", lambda a: F.struct(a["arrival_id"], a["pick_id"], a["phase"], a["d"], a["r"]))
    origin = {"origin_id": name, "time": F.col("_s.origin_time"), "x": F.col("_s.x"), "y": F.col("_s.y"), "z": F.col("_s.z"),
              "evaluation_mode": F.lit("manual"), "evaluation_status": ev.preferred_origin(events)["evaluation_status"], "arrivals": arrivals_now}
    magnitude = {"magnitude_id": name, "origin_id": name, "mag": F.col("_s.magnitude"), "magnitude_type": F.lit("Mw"),
                 **{c: F.col(f"_s.{c}") for c in RESULTS if c != "magnitude"}}

    def appended(column: str, key: str, values: dict) -> F.Column:
        new = F.struct(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in types[column]))
        return F.concat(F.filter(F.coalesce(column, F.array().cast(events.schema[column].dataType)), lambda o: ~o[key].eqNullSafe(name)), F.array(new))

    measured = F.col("_s.magnitude").isNotNull()
    joined = events.join(solved.select("event_id", F.struct(*solved.columns).alias("_s")), "event_id").join(kept, "event_id")
    changed = {"origins": appended("origins", "origin_id", origin), "preferred_origin_id": name,
               "magnitudes": F.when(measured, appended("magnitudes", "magnitude_id", magnitude)).otherwise(F.col("magnitudes")),
               "preferred_magnitude_id": F.when(measured, name).otherwise(F.col("preferred_magnitude_id")),
               "modified_at": F.greatest(F.current_timestamp(), F.col("modified_at") + F.expr("interval 1 microsecond"))}
    return joined.select(*(changed[c].alias(c) if c in changed else F.col(c) for c in events.columns))


def pick_quality_report(spark: SparkSession, root: str, close_s: float = 0.005) -> DataFrame:
    """Error of automatic picks against analyst picks per sensor and phase: median, spread and share within 5 ms.

    Analyst picks count where the event has two-second waveforms of the sensor, so that a pick could have been made.
    """
    sensors = load(spark, root, "sensors").select("sensor").distinct()
    recorded = load(spark, root, "event_traces").where("kind = 'fixed'").select("event_id", "sensor").distinct()
    analyst = (ev.resolve_arrivals(_reviewed(spark, root)).where("pick_time is not null").groupBy("event_id", "sensor", "phase")
               .agg(F.min("pick_time").alias("analyst")).join(recorded, ["event_id", "sensor"], "left_semi").join(sensors, "sensor", "left_semi"))
    automatic = pick_phases(spark, root).select("event_id", "sensor", "phase", F.col("pick_time").alias("automatic"))
    error = (F.unix_micros("automatic") - F.unix_micros("analyst")) / 1e6
    both = written(analyst.join(automatic, ["event_id", "sensor", "phase"], "left").select("sensor", "phase", error.alias("error")), "pick-errors")
    middle = both.groupBy("sensor", "phase").agg(
        F.count("*").alias("n_analyst"), F.count("error").alias("n_both"), F.median("error").alias("median_error"),
        F.avg((F.abs("error") <= close_s).cast("double")).alias("within_5ms"))
    spread = (both.join(middle.select("sensor", "phase", "median_error"), ["sensor", "phase"]).groupBy("sensor", "phase")
              .agg(F.median(F.abs(F.col("error") - F.col("median_error"))).alias("spread")))
    return middle.join(spread, ["sensor", "phase"]).select("sensor", "phase", "n_analyst", "n_both", "median_error", "spread", "within_5ms")

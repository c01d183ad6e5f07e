"""Full ingestion of upstream events with their waveforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minequake import SITE_TZ
from minequake.operators import events as ev
from minequake.operators import recordings as rc
from minequake.operators import scoring, stacking
from minequake.plans.events import arrivals_by_sensor, fresh_events, straight_rays
from minequake.plans.waveforms import context_sensors, peak_magnitudes
from minequake.session import scratch_path, written
from minequake.sources import catalog_io
from minequake.tables import load


def preprocess_events(spark: SparkSession, root: str, store: str | None = None, tolerance: float = 0.5,
                      threshold: float = 0.1, windows=((6, 8), (17, 19)), tz: str = SITE_TZ) -> DataFrame:
    """New catalog events, located, measured and classified from their waveforms.

    Takes the upstream events that the catalog does not know, gathers their two-second waveforms (from the recordings
    where the event traces lack a sensor) and leaves out events without any. Stacking gives place and time, peaks the
    magnitude, and the weights of ``class_weights`` the type; what too few sensors cannot give stays as upstream has it.

    Each run adds a snapshot below ``store`` with the whole catalog and, for its own new events, their waveforms
    and their rays to every sensor. It starts from the newest catalog there, so a second run finds nothing new.
    """
    store = store or scratch_path(spark, "event-store")
    catalog = load(spark, catalog_io.latest_snapshot(spark, store) or root, "event_catalog")
    sensors, traces = load(spark, root, "sensors"), load(spark, root, "event_traces")
    current = ev.with_preferred(ev.current_versions(load(spark, root, "quake_events")))
    upstream = current.select("event_id", *(F.col(f"_origin.{c}").alias(n) for c, n in (("time", "time_utc"), ("x", "x"), ("y", "y"), ("z", "z"))),
                              F.col("_magnitude.mag").alias("magnitude"), "signal_score", arrivals_by_sensor().alias("_arr"))
    fresh = written(fresh_events(upstream, catalog, tolerance, threshold), "fresh-events")

    traces = written(traces.join(fresh.select("event_id"), "event_id", "left_semi"), "fresh-traces")
    fixed = traces.where(F.col("kind") == "fixed")
    waves = written(rc.event_waveforms(fresh.where("time_utc is not null"), fixed, load(spark, root, "recordings")), "fresh-waveforms")
    located = written(stacking.locate_by_stacking(waves, sensors).select(
        "event_id", F.struct(F.col("origin_time").alias("time_utc"), "x", "y", "z").alias("found")), "fresh-places")
    place = F.coalesce("found", F.struct("time_utc", "x", "y", "z"))
    events = (fresh.join(waves.select("event_id").distinct(), "event_id", "left_semi").join(located, "event_id", "left")
              .withColumn("place", place))

    placed = events.select("event_id", "place.*")
    magnitudes = peak_magnitudes(placed, fixed, sensors).select("event_id", F.col("magnitude").alias("measured"))
    magnitudes = events.join(magnitudes, "event_id", "left").select("event_id", F.coalesce("measured", "magnitude").alias("magnitude"))
    scores = scoring.linear_scores(placed.join(magnitudes, "event_id"), traces, load(spark, root, "class_weights"))
    context = context_sensors(events, traces, sensors).select("event_id", F.col("sensor").alias("context_sensor"))
    label = ev.label_blasts(ev.top_class(F.col("class_scores")), F.col("time_utc"), windows, tz)
    new = (events.drop("magnitude").join(magnitudes, "event_id").join(scores, "event_id", "left").join(context, "event_id", "left")
           .withColumn("event_type", label))
    new = written(new.select("event_id", "place.*", "magnitude", "event_type", *ev.first_status(F.col("event_type")), "context_sensor", "_arr"), "new-events")

    kept = traces.where(F.col("kind") != "fixed").select("event_id", "kind", "sensor", "channel", "start_time", "sample_rate", "calib", "samples")
    waveforms = kept.join(new.select("event_id"), "event_id", "left_semi").unionByName(
        waves.drop("source").withColumn("kind", F.lit("fixed")))
    rays = straight_rays(new.select("event_id", *(F.col(c).alias(f"o{c}") for c in "xyz"), "_arr"), sensors)
    result = new.drop("_arr")
    catalog_io.write_tables({"event_catalog": catalog_io.upsert(catalog, result.drop("process", "context_sensor"), "event_id", "ignore"),
                             "event_traces": waveforms, "rays": rays}, store)
    return result

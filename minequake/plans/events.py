"""Jobs over the upstream event feed: flattening, routing, picks, rays and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minequake import SITE_TZ
from minequake.functions.geometry import azimuth, distance3d, takeoff
from minequake.functions.time import iso_micros
from minequake.operators import catalog as cat
from minequake.operators import events as ev
from minequake.operators import grid as gr
from minequake.operators import triggers as tg
from minequake.operators.timejoin import bucket_band_join, nearest_in_time
from minequake.sources import catalog_io
from minequake.tables import load


def _current(spark, root):
    return ev.current_versions(load(spark, root, "quake_events"))


def flatten_events(spark: SparkSession, root: str) -> DataFrame:
    """Flat rows of the current upstream events."""
    return ev.flatten_events(_current(spark, root))


def resolve_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals of the preferred origin with their picks' sensor and time."""
    return ev.resolve_arrivals(_current(spark, root))


def reviewed_events(spark: SparkSession, root: str) -> DataFrame:
    """Events an analyst reviewed."""
    return ev.reviewed_events(_current(spark, root))


def origin_shift(spark: SparkSession, root: str) -> DataFrame:
    """Distance and time between the preferred and the first origin."""
    return ev.origin_shift(_current(spark, root))


def top_classes(spark: SparkSession, root: str) -> DataFrame:
    """Best and second-best classifier labels per event."""
    return ev.top_classes(_current(spark, root))


def gate_noise(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    """Events whose signal score passes the noise gate."""
    return ev.gate_noise(_current(spark, root), threshold).select("event_id", "signal_score")


def route_events(spark: SparkSession, root: str, force_accept: bool = False,
                 force_automatic: bool = False) -> DataFrame:
    """Status and processing flag per event from its type."""
    return ev.route_events(_current(spark, root), force_accept, force_automatic)


def route_events_by_likelihood(spark: SparkSession, root: str, threshold: float = 0.6) -> DataFrame:
    """Routing with a likelihood threshold and a large-magnitude override."""
    return ev.route_events_by_likelihood(_current(spark, root), threshold)


def _located(spark, root):
    cur = ev.with_preferred(_current(spark, root)).where(F.col("_origin").isNotNull())
    return cur


def picks_by_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and phase, its pick times and event ids in time order."""
    cur = _located(spark, root)
    p = cur.select("event_id", F.explode("picks").alias("_p")).where(F.col("_p.phase").isin("P", "S"))
    g = p.groupBy(F.col("_p.sensor").alias("sensor"), F.col("_p.phase").alias("phase")).agg(
        F.count(F.lit(1)).alias("n_picks"),
        F.array_sort(F.collect_list(F.struct(F.col("_p.time").alias("t"), F.col("_p.pick_id").alias("pid"),
                                             F.col("event_id").alias("e")))).alias("_l"))
    return g.select("sensor", "phase", "n_picks", F.transform("_l", lambda x: x["t"]).alias("pick_times"),
                    F.transform("_l", lambda x: x["e"]).alias("event_ids"))


def sensor_bundles(spark: SparkSession, root: str) -> DataFrame:
    """One row per event and sensor with P and S pick times, residuals and distance."""
    a = ev.resolve_arrivals(_current(spark, root))

    g = a.groupBy("event_id", "sensor").agg(
        F.min_by(F.struct(F.col("pick_time").alias("t"), F.col("time_residual").alias("r"),
                          F.col("distance").alias("d")),
                 F.when(F.col("phase") == "P", F.struct("pick_time", "position"))).alias("_p"),
        F.count(F.when(F.col("phase") == "P", 1)).alias("_np"),
        F.min_by(F.struct(F.col("pick_time").alias("t"), F.col("time_residual").alias("r"),
                          F.col("distance").alias("d")),
                 F.when(F.col("phase") == "S", F.struct("pick_time", "position"))).alias("_s"),
        F.count(F.when(F.col("phase") == "S", 1)).alias("_ns"))
    p = F.when(F.col("_np") > 0, F.col("_p"))
    s = F.when(F.col("_ns") > 0, F.col("_s"))
    return g.select("event_id", "sensor", F.coalesce(iso_micros(p["t"]), F.lit("")).alias("p_time"),
                    F.coalesce(iso_micros(s["t"]), F.lit("")).alias("s_time"),
                    F.coalesce(p["r"], F.lit(0.0)).alias("p_residual"),
                    F.coalesce(s["r"], F.lit(0.0)).alias("s_residual"),
                    F.coalesce(p["d"], s["d"], F.lit(0.0)).alias("distance"))


def _arrival_travel_times(spark, root):
    cur = ev.with_preferred(_current(spark, root)).where(F.col("_origin").isNotNull())
    a = ev.resolve_arrivals(cur.drop("_origin", "_magnitude"))
    o = cur.select("event_id", F.col("_origin.x").alias("ox"), F.col("_origin.y").alias("oy"),
                   F.col("_origin.z").alias("oz"))
    sensors = load(spark, root, "sensors").select("sensor", F.col("x").alias("sx"), F.col("y").alias("sy"),
                                                  F.col("z").alias("sz"))
    j = a.join(o, "event_id").join(sensors, "sensor")
    v = gr.speed(F.col("phase"))
    return j.withColumn("tt", distance3d(F.col("ox"), F.col("oy"), F.col("oz"), F.col("sx"), F.col("sy"),
                                         F.col("sz")) / v).where(F.col("tt").isNotNull()
                                                                 & F.col("pick_time").isNotNull())


def estimate_origin_time(spark: SparkSession, root: str) -> DataFrame:
    """Origin time per event: mean of pick time minus straight-ray travel time."""
    j = _arrival_travel_times(spark, root)
    ref = F.min(F.unix_micros("pick_time")).over(Window.partitionBy("event_id"))
    j = j.withColumn("_ref", ref).withColumn("_r", (F.unix_micros("pick_time") - F.col("_ref")) - F.col("tt") * 1e6)
    g = j.groupBy("event_id").agg(F.count(F.lit(1)).alias("n_arrivals"), F.first("_ref").alias("_ref"),
                                  F.avg("_r").alias("_m"))
    return g.select("event_id", "n_arrivals",
                    F.timestamp_micros(F.col("_ref") + F.floor(F.col("_m") + 0.5).cast("bigint")).alias("origin_time"))


def time_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Predicted minus picked time per arrival from the estimated origin time."""
    j = _arrival_travel_times(spark, root)
    o = estimate_origin_time(spark, root)
    j = j.join(o.select("event_id", "origin_time"), "event_id")
    res = (F.unix_micros("origin_time") - F.unix_micros("pick_time")) / 1e6 + F.col("tt")
    return j.select("event_id", "arrival_id", "sensor", "phase", res.alias("residual"))


def arrivals_by_sensor() -> F.Column:
    """Once per event: each arrival of ``_origin`` in order, with the sensor and phase of every
    pick sharing its id, so a ray looks up its arrival in one short scan."""
    return F.flatten(F.transform(
        F.col("_origin.arrivals"), lambda a: F.transform(
            F.filter("picks", lambda p: p["pick_id"] == a["pick_id"]),
            lambda p: F.struct(p["sensor"].alias("sensor"), p["phase"].alias("phase"),
                               a["arrival_id"].alias("arrival_id")))))


def attach_rays(spark: SparkSession, root: str, vp: float = gr.VP, vs: float = gr.VS) -> DataFrame:
    """Straight rays from each event's origin to every inventory sensor, P and S,
    with the arrival whose pick has that sensor and phase."""
    cur = ev.with_preferred(_current(spark, root)).where(F.col("_origin").isNotNull())
    resolved = arrivals_by_sensor()
    o = cur.select("event_id", F.col("_origin.x").alias("ox"), F.col("_origin.y").alias("oy"),
                   F.col("_origin.z").alias("oz"), resolved.alias("_arr"))
    return straight_rays(o, load(spark, root, "sensors"), vp, vs)


def straight_rays(origins: DataFrame, sensors: DataFrame, vp: float = gr.VP, vs: float = gr.VS) -> DataFrame:
    """P and S rays from each place (``event_id, ox, oy, oz``) to every sensor; ``_arr`` holds
    the event's arrivals with their sensor and phase."""
    sensors = sensors.select("sensor", F.col("x").alias("sx"), F.col("y").alias("sy"), F.col("z").alias("sz"))
    phases = F.explode(F.array(F.struct(F.lit("P").alias("phase"), F.lit(vp).alias("v")),
                               F.struct(F.lit("S").alias("phase"), F.lit(vs).alias("v"))))
    j = origins.crossJoin(gr.checked_broadcast(sensors)).withColumn("_ph", phases)
    length = distance3d(F.col("ox"), F.col("oy"), F.col("oz"), F.col("sx"), F.col("sy"), F.col("sz"))
    j = j.withColumn("length", length)
    matching = F.filter("_arr", lambda a: (a["sensor"] == F.col("sensor")) & (a["phase"] == F.col("_ph.phase")))
    return j.select(
        "event_id", "sensor", F.col("_ph.phase").alias("phase"),
        F.try_element_at(matching, F.lit(1))["arrival_id"].alias("arrival_id"), "length",
        (F.col("length") / F.col("_ph.v")).alias("travel_time"),
        F.when(F.col("length") > 0, azimuth(F.col("sx") - F.col("ox"), F.col("sy") - F.col("oy"))).alias("azimuth"),
        F.when(F.col("length") > 0, azimuth(F.col("ox") - F.col("sx"), F.col("oy") - F.col("sy"))).alias("back_azimuth"),
        takeoff(F.col("sz") - F.col("oz"), F.col("length")).alias("takeoff_angle"))


def fresh_events(events: DataFrame, catalog: DataFrame, tolerance: float = 0.5, threshold: float = 0.1) -> DataFrame:
    """The ``events`` that the catalog neither knows by id nor has within ``tolerance`` seconds, without noise."""
    return ev.gate_noise(cat.without_neighbor(cat.new_events(events, catalog), catalog, tolerance), threshold)


def ingest_new_events(spark: SparkSession, root: str, tolerance: float = 0.5, threshold: float = 0.1,
                      windows=((6, 8), (17, 19)), tz: str = SITE_TZ, out: str | None = None) -> DataFrame:
    """New catalog rows from the upstream feed: skip known ids and near duplicates,
    gate noise, classify, label blasts, set status and processing flag.

    With ``out`` the surviving rows are added to the catalog (existing ids are
    never overwritten) and written as a new snapshot.
    """
    catalog = load(spark, root, "event_catalog")
    cur = ev.with_preferred(_current(spark, root))
    flat = cur.select("event_id", F.col("_origin.time").alias("time_utc"), F.col("_origin.x").alias("x"),
                      F.col("_origin.y").alias("y"), F.col("_origin.z").alias("z"),
                      F.col("_magnitude.mag").alias("magnitude"), "event_type", "class_scores", "signal_score")
    fresh = fresh_events(flat, catalog, tolerance, threshold)
    etype = F.coalesce(ev.top_class(F.col("class_scores")), F.col("event_type"))
    etype = ev.label_blasts(etype, F.col("time_utc"), windows, tz)
    res = fresh.withColumn("event_type", etype).select(
        "event_id", "time_utc", "x", "y", "z", "magnitude", "event_type", *ev.first_status(F.col("event_type")))
    if out:
        catalog_io.write_snapshot(catalog_io.upsert(catalog, res.drop("process"), "event_id", "ignore"), out)
    return res


def _detections(spark, root):
    return tg.associate(tg.unique_onsets(load(spark, root, "sensor_triggers")))


def detection_coverage(spark: SparkSession, root: str, before: float = 0.5, after: float = 1.5) -> DataFrame:
    """Upstream events per UTC day and type, and how many the trigger association detects."""
    flat = ev.flatten_events(_current(spark, root)).where(F.col("time_utc").isNotNull()) \
        .select("event_id", F.coalesce("event_type", F.lit("unknown")).alias("event_type"), "time_utc")
    center = (after - before) / 2.0
    radius = (after + before) / 2.0
    shifted = flat.withColumn("_c", F.col("time_utc") + F.expr(f"make_dt_interval(0,0,0,{center})"))
    det = _detections(spark, root).select(F.col("detection_time"), F.col("support"))
    near = nearest_in_time(shifted, det, "_c", "detection_time", radius, ["support"])
    near = near.withColumn("_hit", F.col("_prev").isNotNull() | F.col("_next").isNotNull())
    g = near.groupBy(F.to_date("time_utc").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if("_hit").alias("n_detected"))
    return g.withColumn("ratio", F.col("n_detected") / F.col("n_events"))


def spawn_events(spark: SparkSession, root: str, before: float = 1.0, after: float = 3.0) -> DataFrame:
    """Clones of each upstream event at every detection within ``[t - before, t + after]``
    (or one clone at ``t``), with new deterministic ids."""
    flat = ev.flatten_events(_current(spark, root)).where(F.col("time_utc").isNotNull()) \
        .select(F.col("event_id").alias("parent_id"), "time_utc", "x", "y", "z", "magnitude", "event_type")
    return clone_at_detections(flat, _detections(spark, root), before, after)


def clone_at_detections(events: DataFrame, detections: DataFrame, before: float = 1.0, after: float = 3.0) -> DataFrame:
    """One clone of each event per ``detection_time`` in its window, or one at the event's own time without any."""
    found = bucket_band_join(events, detections.select("detection_time"), "time_utc", "detection_time", before, after) \
        .withColumn("_t", F.col("detection_time")).drop("detection_time")
    alone = events.join(found.select("parent_id").distinct(), "parent_id", "left_anti").withColumn("_t", F.col("time_utc"))
    j = found.unionByName(alone).drop("time_utc").dropDuplicates(["parent_id", "_t"])
    seed = F.concat_ws("|", F.col("parent_id"), F.unix_micros("_t").cast("string"))
    return j.select("parent_id",
                    F.concat(F.lit("spawn-"), F.substring(F.sha2(F.concat(seed, F.lit("|event")), 256), 1, 24)).alias("event_id"),
                    F.concat(F.lit("spawn-"), F.substring(F.sha2(F.concat(seed, F.lit("|origin")), 256), 1, 24)).alias("origin_id"),
                    F.concat(F.lit("spawn-"), F.substring(F.sha2(F.concat(seed, F.lit("|magnitude")), 256), 1, 24)).alias("magnitude_id"),
                    F.col("_t").alias("time_utc"), "x", "y", "z", "magnitude", "event_type")


def locate_by_picks(spark: SparkSession, root: str, grid: gr.Grid = gr.Grid()) -> DataFrame:
    """Grid node with the least spread of pick time minus travel time per event."""
    cur = _current(spark, root)
    p = cur.select("event_id", F.explode("picks").alias("_p")).where(F.col("_p.phase").isin("P", "S"))
    sensors = load(spark, root, "sensors").select("sensor", F.col("x").alias("sx"), F.col("y").alias("sy"),
                                                  F.col("z").alias("sz"))
    p = p.select("event_id", F.col("_p.sensor").alias("sensor"), F.col("_p.phase").alias("phase"),
                 F.unix_micros(F.col("_p.time")).alias("pick_us")).where(F.col("pick_us").isNotNull())
    p = p.join(sensors, "sensor")
    return gr.grid_search_picks(p, grid)


def travel_time_table(spark: SparkSession, root: str, grid: gr.Grid = gr.Grid()) -> DataFrame:
    """Straight-ray travel times, azimuths and take-off angles from every node to every sensor."""
    return gr.travel_time_table(spark, load(spark, root, "sensors"), grid)


def sample_grid(spark: SparkSession, root: str, sensor: str = "1", phase: str = "P",
                grid: gr.Grid = gr.Grid()) -> DataFrame:
    """Trilinear interpolation of one sensor's travel-time grid at each catalog event."""
    sens = load(spark, root, "sensors").where(F.col("sensor") == sensor)
    values = gr.travel_time_table(spark, sens, grid).where(F.col("phase") == phase)
    pts = load(spark, root, "event_catalog").select("event_id", "x", "y", "z")
    return gr.sample_grid(pts, values, grid).select("event_id", "travel_time")


def read_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The clean sensor dimension: one row per sensor and real channel."""
    from minequake.sources.inventory import read_inventory as inv
    return inv(load(spark, root, "sensors"))


def event_xml_exchange(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the current upstream events as XML documents and import them back.

    ``out`` is the folder for the documents (a new folder below the shared
    checkpoint folder by default); the result is the imported events."""
    from minequake.session import scratch_path
    from minequake.sources import event_xml
    path = out or scratch_path(spark, "event-xml")
    event_xml.write_event_xml(_current(spark, root), path)
    return event_xml.read_event_xml(spark, path)


def event_features(spark: SparkSession, root: str) -> DataFrame:
    """Classifier features per current upstream event: summary, two-second
    waveform statistics and context-trace energy share."""
    from minequake.operators import scoring
    o = ev.with_preferred(_current(spark, root)).where(F.col("_origin.time").isNotNull())
    events = o.select("event_id", F.col("_origin.time").alias("time_utc"), F.col("_magnitude.mag").alias("magnitude"),
                      F.col("_origin.z").alias("z"), F.col("_origin.uncertainty").alias("uncertainty"),
                      F.coalesce(F.size("_origin.arrivals"), F.lit(0)).alias("n_arrivals"))
    t = load(spark, root, "event_traces")
    return scoring.event_features(events, t.where(F.col("kind") == "fixed"), t.where(F.col("kind") == "context"))


def score_events(spark: SparkSession, root: str, model=None, labels=None, predict=None) -> DataFrame:
    """Class probabilities per event from a caller-supplied model: a fitted Spark
    ML model over an assembled ``features`` vector, ``predict``, a function
    from a pandas frame of features to one probability column per label, or else
    the linear model in the table ``class_weights``."""
    from pyspark.ml.feature import VectorAssembler
    from minequake.operators import scoring
    if model is None and predict is None:
        events = ev.flatten_events(_current(spark, root)).select("event_id", "magnitude", "z")
        scores = scoring.linear_scores(events, load(spark, root, "event_traces"), load(spark, root, "class_weights"))
        return scoring.with_top_class(scores)
    feats = event_features(spark, root)
    if model is not None:
        vec = VectorAssembler(inputCols=list(scoring.FEATURES), outputCol="features").transform(feats)
        scores = scoring.score_with_model(vec, model, labels)
    else:
        scores = scoring.score_with_function(feats, predict, labels)
    return scoring.with_top_class(scores)


def ingest_and_split_events(spark: SparkSession, root: str, min_sensors: int = 3, sta: float = 0.01,
                            lta: float = 0.1, on: float = 5.0, off: float = 3.0, window: float = 1.0,
                            before: float = 0.5, after: float = 1.5, out: str | None = None) -> DataFrame:
    """Event ingestion that re-detects sub-events inside each new event's waveforms.

    New catalog rows come from :func:`ingest_new_events`. For each, the longest
    waveform of every sensor channel is combined into a composite per sensor,
    STA/LTA triggers are found on it, and the greedy network association runs
    over that event's onsets (a group bounded by the sensor inventory). Each
    detection becomes one catalog event with a deterministic id derived from
    the parent and the detection time, timed at the parent's time plus the
    detection's delay after the event's first detection; an event without a
    detection is stored as it is. With ``out`` the rows are added to the catalog
    as a new snapshot.
    """
    from minequake.operators import traces as tr
    from minequake.plans.characterize import longest_traces
    new = ingest_new_events(spark, root)
    t = longest_traces(spark, root).join(new.select("event_id"), "event_id", "left_semi")
    rates = t.groupBy("event_id", "sensor").agg(F.min("sample_rate").alias("sample_rate"))
    comp = tr.composite(t).join(rates, ["event_id", "sensor"])
    onsets = tr.sta_lta_intervals(comp, tr.fill_nan(F.col("samples")), sta, lta, on, off) \
        .select("event_id", "sensor", F.unix_micros("on_time").alias("t")).withColumn("cand", F.lit(True))
    w_us, b_us, a_us = int(round(window * 1e6)), int(round(before * 1e6)), int(round(after * 1e6))

    def run(pdf):
        det = tg._greedy(pdf, min_sensors - 1, w_us, b_us, a_us)
        return det.assign(parent_id=pdf["event_id"].iloc[0])[["parent_id", "t", "support"]]

    det = onsets.groupBy("event_id").applyInPandas(run, "parent_id string, t long, support long")
    first = F.min("t").over(Window.partitionBy("parent_id"))
    det = det.withColumn("_delay", F.col("t") - first)
    j = new.join(det, new.event_id == det.parent_id, "left")
    seed = F.concat_ws("|", F.col("event_id"), F.col("t").cast("string"))
    child_id = F.concat(F.lit("split-"), F.substring(F.sha2(seed, 256), 1, 24))
    res = j.select(F.when(F.col("t").isNotNull(), child_id).otherwise(F.col("event_id")).alias("event_id"),
                   F.col("event_id").alias("parent_id"),
                   F.when(F.col("t").isNotNull(), F.timestamp_micros(F.unix_micros("time_utc") + F.col("_delay")))
                   .otherwise(F.col("time_utc")).alias("time_utc"),
                   "x", "y", "z", "magnitude", "event_type", "status", "process",
                   F.col("support").alias("n_sensors"))
    if out:
        catalog = load(spark, root, "event_catalog")
        catalog_io.write_snapshot(catalog_io.upsert(catalog, res.drop("process", "parent_id", "n_sensors"),
                                                    "event_id", "ignore"), out)
    return res


def migrate_reviewed_catalog(spark: SparkSession, root: str, skip_existing: bool = True, dedupe_s: float = 1.0,
                             grid: gr.Grid = gr.Grid(), out: str | None = None) -> DataFrame:
    """Import reviewed historical events into the catalog.

    Reviewed events (not automatic, with arrivals) of the upstream feed, minus
    ids already stored when ``skip_existing``, are re-timed from their picks
    (mean pick time minus straight-ray travel time), de-duplicated at
    ``dedupe_s`` (an event is dropped when another starts within that time
    before it; at the same time the larger id goes), relocated by grid search on
    their picks, classified by their best class score (else their type) and
    given their ray count. Events that cannot be relocated keep their origin.
    With ``out`` the rows are added to the catalog as a new snapshot.
    """
    cur = _current(spark, root)
    reviewed = ev.reviewed_events(cur).select("event_id")
    flat = ev.flatten_events(cur).join(reviewed, "event_id", "left_semi")
    catalog = load(spark, root, "event_catalog")
    if skip_existing:
        flat = cat.new_events(flat, catalog)
    timed = flat.join(estimate_origin_time(spark, root).select("event_id", "origin_time"), "event_id", "left") \
        .withColumn("time_utc", F.coalesce("origin_time", "time_utc")).where(F.col("time_utc").isNotNull())
    kept = cat.drop_near_duplicates(timed, dedupe_s)
    p = cur.join(kept.select("event_id"), "event_id", "left_semi") \
        .select("event_id", F.explode("picks").alias("_p")).where(F.col("_p.phase").isin("P", "S"))
    sensors = load(spark, root, "sensors").select("sensor", F.col("x").alias("sx"), F.col("y").alias("sy"),
                                                  F.col("z").alias("sz"))
    p = p.select("event_id", F.col("_p.sensor").alias("sensor"), F.col("_p.phase").alias("phase"),
                 F.unix_micros(F.col("_p.time")).alias("pick_us")).where(F.col("pick_us").isNotNull()) \
        .join(gr.checked_broadcast(sensors), "sensor")
    loc = gr.grid_search_picks(p, grid).select("event_id", F.col("x").alias("_lx"), F.col("y").alias("_ly"),
                                               F.col("z").alias("_lz"), F.col("origin_time").alias("_lt"))
    npick = p.groupBy("event_id").agg(F.count(F.lit(1)).cast("int").alias("npick"))
    rays = attach_rays(spark, root).join(kept.select("event_id"), "event_id", "left_semi") \
        .groupBy("event_id").agg(F.count(F.lit(1)).alias("n_rays"))
    scores = cur.select("event_id", ev.top_class(F.col("class_scores")).alias("_class"))
    j = kept.join(loc, "event_id", "left").join(npick, "event_id", "left").join(rays, "event_id", "left") \
        .join(scores, "event_id", "left")
    res = j.select("event_id", F.coalesce("_lt", "time_utc").alias("time_utc"), F.coalesce("_lx", "x").alias("x"),
                   F.coalesce("_ly", "y").alias("y"), F.coalesce("_lz", "z").alias("z"), "magnitude",
                   "magnitude_type", F.coalesce("_class", "event_type").alias("event_type"),
                   F.coalesce("evaluation_mode", F.lit("manual")).alias("evaluation_mode"),
                   F.lit("accepted").alias("status"), F.coalesce("npick", F.lit(0)).alias("npick"),
                   F.coalesce("n_rays", F.lit(0)).alias("n_rays"), F.col("_lx").isNotNull().alias("relocated"))
    if out:
        catalog_io.write_snapshot(catalog_io.upsert(catalog, res.drop("n_rays", "relocated"), "event_id", "ignore"),
                                  out)
    return res

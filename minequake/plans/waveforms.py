"""Waveform jobs over event traces and continuous recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minequake.functions.geometry import distance3d
from minequake.operators import recordings as rc
from minequake.operators import traces as tr
from minequake.tables import load, scalar

ID_COLS = ("event_id", "kind", "sensor", "channel", "start_time")


def _traces(spark, root):
    return load(spark, root, "event_traces")


def _ids(df: DataFrame) -> DataFrame:
    return df.select(*ID_COLS, tr.n_samples(F.col("samples")).alias("n_samples"))


def drop_blacklisted(spark: SparkSession, root: str, blacklist=("47", "88", "130")) -> DataFrame:
    """Event traces of sensors not on the blacklist."""
    return _ids(tr.drop_blacklisted(_traces(spark, root), blacklist))


def drop_dead_traces(spark: SparkSession, root: str) -> DataFrame:
    """Event traces without NaN and with some non-zero sample."""
    return _ids(tr.drop_dead_traces(_traces(spark, root)))


def keep_complete_traces(spark: SparkSession, root: str, fraction: float = 0.9) -> DataFrame:
    """Traces of sensors whose first channel is at least ``fraction`` complete."""
    return _ids(tr.keep_complete(_traces(spark, root), fraction))


def keep_longest_traces(spark: SparkSession, root: str) -> DataFrame:
    """Traces as long as their event's longest."""
    return _ids(tr.keep_longest(_traces(spark, root)))


def fill_nan_samples(spark: SparkSession, root: str) -> DataFrame:
    """Traces with NaN samples replaced by zero and the number replaced."""
    t = _traces(spark, root)
    return t.select("event_id", "kind", "sensor", "channel", "start_time", tr.nan_count(F.col("samples")).alias("nan_count"),
                    tr.fill_nan(F.col("samples")).alias("samples"))


def relabel_traces(spark: SparkSession, root: str, network: str = "MM",
                   overrides=None) -> DataFrame:
    """Traces with the network set and first channels of listed sensors renamed."""
    overrides = overrides if overrides is not None else {"12": "N", "47": "E"}
    t = tr.relabel_traces(_traces(spark, root), network, overrides)
    return t.select("event_id", "kind", "sensor", "start_time", "old_channel", "network", "channel")


def earliest_peak(spark: SparkSession, root: str) -> DataFrame:
    """Per event, the earliest absolute-peak time in the fixed-length waveforms."""
    return tr.earliest_peak(_traces(spark, root))


def dominant_component(spark: SparkSession, root: str) -> DataFrame:
    """Per event and sensor, the channel of greatest variance."""
    return tr.dominant_component(_traces(spark, root))


def detrend_traces(spark: SparkSession, root: str, kind: str = "linear") -> DataFrame:
    """Traces with the mean or least-squares line removed."""
    t = _traces(spark, root)
    return t.select("event_id", "kind", "sensor", "channel", "start_time",
                    tr.detrend(F.col("samples"), kind).alias("samples"))


def taper_traces(spark: SparkSession, root: str, max_fraction: float = 0.01,
                 max_seconds: float = 0.01) -> DataFrame:
    """Traces with Hann ramps on both ends."""
    t = _traces(spark, root)
    return t.select("event_id", "kind", "sensor", "channel", "start_time",
                    tr.taper(F.col("samples"), F.col("sample_rate"), max_fraction, max_seconds).alias("samples"))


def composite_traces(spark: SparkSession, root: str) -> DataFrame:
    """One composite trace per event, kind and sensor."""
    return tr.composite(_traces(spark, root))


def sta_lta_ratio(spark: SparkSession, root: str, sta: float = 0.01, lta: float = 0.1) -> DataFrame:
    """Recursive STA/LTA ratio per trace."""
    t = _traces(spark, root)
    return t.select("event_id", "kind", "sensor", "channel", "start_time",
                    tr.sta_lta(F.col("samples"), F.col("sample_rate"), sta, lta).alias("ratio"))


def trigger_intervals(spark: SparkSession, root: str, on: float = 5.0, off: float = 3.0) -> DataFrame:
    """On/off trigger intervals of each trace's STA/LTA ratio."""
    t = _traces(spark, root)
    t = t.select("event_id", "kind", "sensor", "channel", "start_time", "sample_rate",
                 tr.sta_lta(F.col("samples"), F.col("sample_rate")).alias("ratio"))
    out = tr.trigger_intervals(t, "ratio", on, off)
    return out.select("event_id", "kind", "sensor", "channel", F.col("n").cast("int"), "on_time", "off_time")


def trim_traces(spark: SparkSession, root: str, before: float = 0.2, after: float = 0.8,
                pad: bool = False) -> DataFrame:
    """Traces cut to ``[t - before, t + after]`` around their catalog event time."""
    c = load(spark, root, "event_catalog").select("event_id", "time_utc")
    t = _traces(spark, root).join(c, "event_id")
    lo = F.col("time_utc") - F.expr(f"make_dt_interval(0,0,0,{before})")
    hi = F.col("time_utc") + F.expr(f"make_dt_interval(0,0,0,{after})")
    t = t.withColumn("_c", tr.trim(F.col("samples"), F.col("start_time"), F.col("sample_rate"), lo, hi, pad))
    return t.select("event_id", "kind", "sensor", "channel", F.col("_c.start_time").alias("start_time"),
                    F.col("_c.samples").alias("samples"))


def nearest_context_sensor(spark: SparkSession, root: str, blacklist=("47",)) -> DataFrame:
    """Per catalog event, the closest usable sensor with a NaN-free context trace."""
    return context_sensors(load(spark, root, "event_catalog"), _traces(spark, root), load(spark, root, "sensors"), blacklist)


def context_sensors(events: DataFrame, traces: DataFrame, sensors: DataFrame, blacklist=("47",)) -> DataFrame:
    """The closest sensor per event whose context traces hold no NaN, and its distance."""
    c = events.where("x is not null and y is not null and z is not null")
    t = traces.where((F.col("kind") == "context") & ~F.col("sensor").isin(*blacklist))
    ok = t.groupBy("event_id", "sensor").agg(F.max(F.coalesce(tr.has_nan(F.col("samples")), F.lit(False)).cast("int")).alias("_bad")) \
        .where(F.col("_bad") == 0)
    s = sensors.select("sensor", F.col("x").alias("sx"), F.col("y").alias("sy"), F.col("z").alias("sz"))
    j = ok.join(s, "sensor").join(c.select("event_id", "x", "y", "z"), "event_id")
    j = j.withColumn("distance", distance3d(F.col("x"), F.col("y"), F.col("z"), F.col("sx"), F.col("sy"), F.col("sz")))
    best = j.groupBy("event_id").agg(F.min_by(F.struct("sensor", "distance"), F.struct("distance", "sensor")).alias("_b"))
    return best.select("event_id", "_b.sensor", "_b.distance")


def quick_magnitude(spark: SparkSession, root: str, a: float = 1.0, b: float = -5.0) -> DataFrame:
    """First magnitude estimate: median over sensors of ``a log10(peak R) + b``."""
    fixed = _traces(spark, root).where(F.col("kind") == "fixed")
    return peak_magnitudes(load(spark, root, "event_catalog"), fixed, load(spark, root, "sensors"), a, b)


def peak_magnitudes(events: DataFrame, t: DataFrame, sensors: DataFrame, a: float = 1.0, b: float = -5.0) -> DataFrame:
    """Magnitude per located event from the peaks of its two-second traces ``t`` and the sensors' distances."""
    c = events.where("x is not null and y is not null and z is not null")
    peak = F.array_max(F.filter(F.transform("samples", lambda x: F.abs(x)), lambda x: ~F.isnan(x)))
    t = t.withColumn("_pk", peak * F.col("calib")).where(F.col("_pk") > 0)
    per = t.groupBy("event_id", "sensor").agg(F.max("_pk").alias("peak"))
    s = sensors.select("sensor", F.col("x").alias("sx"), F.col("y").alias("sy"), F.col("z").alias("sz"))
    j = per.join(s, "sensor").join(c.select("event_id", "x", "y", "z"), "event_id")
    r = F.greatest(distance3d(F.col("x"), F.col("y"), F.col("z"), F.col("sx"), F.col("sy"), F.col("sz")), F.lit(1.0))
    j = j.withColumn("_v", F.lit(a) * F.log10(F.col("peak") * r) + F.lit(b))
    return j.groupBy("event_id").agg(F.count(F.lit(1)).alias("n_sensors"), F.median("_v").alias("magnitude"))


def fetch_event_waveforms(spark: SparkSession, root: str, ids=None) -> DataFrame:
    """Event traces for the requested ids with catalog time and magnitude.

    ``ids`` is a list or a one-column DataFrame; by default every catalog event
    is requested.
    """
    c = load(spark, root, "event_catalog").select("event_id", "time_utc", "magnitude")
    if ids is None:
        want = c.select("event_id")
    elif isinstance(ids, DataFrame):
        want = ids.toDF("event_id")
    else:
        want = spark.createDataFrame([(i,) for i in ids], "event_id string")
    want = want.distinct()
    t = _traces(spark, root).join(want, "event_id", "left_semi").join(c, "event_id")
    return t.select("event_id", "time_utc", "magnitude", "kind", "sensor", "channel", "start_time", "sample_rate",
                    tr.n_samples(F.col("samples")).alias("n_samples"))


def _rec(spark, root):
    return load(spark, root, "recordings")


def scan_recordings(spark: SparkSession, root: str, start=None, end=None, sensors=None,
                    contained: bool = False) -> DataFrame:
    """Chunks overlapping a time range as channel traces; null bounds are open."""
    return rc.scan_recordings(_rec(spark, root), start, end, sensors, contained)


def cut_event_windows(spark: SparkSession, root: str, before: float = 0.5, after: float = 1.5) -> DataFrame:
    """Every sensor's continuous samples around each catalog event."""
    c = load(spark, root, "event_catalog").select("event_id", "time_utc")
    out = rc.cut_event_windows(c, _rec(spark, root), before, after)
    return out.select("event_id", "sensor", "channel", "start_time", "n_samples", "samples")


def fill_from_fallback(spark: SparkSession, root: str, fraction: float = 0.9, seconds: float = 2.0) -> DataFrame:
    """Fixed event traces, with sensors missing there cut from the recordings when
    their first channel is complete enough."""
    c = load(spark, root, "event_catalog").select("event_id", "time_utc")
    found = rc.event_waveforms(c, _traces(spark, root).where(F.col("kind") == "fixed"), _rec(spark, root), fraction, seconds)
    return found.select("event_id", "sensor", "channel", "source", tr.n_samples(F.col("samples")).alias("n_samples")).distinct()


def stitch_recordings(spark: SparkSession, root: str, max_gap_s: float = 60.0) -> DataFrame:
    """Continuous segments per sensor channel with sample and NaN counts."""
    return rc.stitch(_rec(spark, root), 1.5, max_gap_s)


def recording_availability(spark: SparkSession, root: str) -> DataFrame:
    """How much of each day every inventory sensor recorded, and its gaps."""
    return rc.availability(load(spark, root, "recordings"), load(spark, root, "sensors"))


def signal_quality_report(spark: SparkSession, root: str, as_of=None, seconds: float = 25.0,
                          lag: float = 120.0, out: str | None = None) -> DataFrame:
    """Per inventory sensor: energy, integrity, rate, count and peak of the recent
    window; ``as_of`` defaults to the latest chunk end. With ``out`` the rows
    are appended to the quality log."""
    r = _rec(spark, root)
    if as_of is None:
        as_of = scalar(r.agg(F.max("end_time")))
    res = rc.signal_quality(r, load(spark, root, "sensors"), as_of, seconds, lag)
    if out:
        res.withColumn("as_of", F.lit(as_of).cast("timestamp")).write.mode("append").parquet(out)
    return res


def silent_sensors(spark: SparkSession, root: str, as_of=None, ttl_minutes: float = 5.0) -> DataFrame:
    """Inventory sensors that sent nothing in the last minutes before ``as_of``."""
    r = _rec(spark, root)
    if as_of is None:
        as_of = scalar(r.agg(F.max("end_time")))
    return rc.silent_sensors(load(spark, root, "sensors"), r, as_of, ttl_minutes)


def trigger_amplitude(spark: SparkSession, root: str, half_width: float = 0.01) -> DataFrame:
    """Peak absolute amplitude within ``half_width`` of each trigger onset."""
    return rc.trigger_amplitude(load(spark, root, "sensor_triggers"), _rec(spark, root), half_width)


def filter_traces(spark: SparkSession, root: str, low: float = 15.0, high: float | None = None,
                  corners: int = 4, zerophase: bool = False) -> DataFrame:
    """Butterworth high-pass (default 15 Hz) or band-pass filtered event traces.

    Traces with NaN samples are zero-filled first, as the filter would spread
    a NaN over the rest of the trace.
    """
    from minequake.operators.response import bandpass
    t = _traces(spark, root)
    return t.select("event_id", "kind", "sensor", "channel", "start_time", "sample_rate",
                    bandpass(tr.fill_nan(F.col("samples")), F.col("sample_rate"), low, high, corners, zerophase)
                    .alias("samples"))


def _with_sensor(spark, root, traces):
    s = load(spark, root, "sensors").select("sensor", "motion", "resonance_hz", "damping",
                                            F.col("x").alias("sx"), F.col("y").alias("sy"), F.col("z").alias("sz"))
    return traces.join(s, "sensor")


def remove_response(spark: SparkSession, root: str, output: str = "velocity",
                    water_level_db: float = 60.0) -> DataFrame:
    """Event traces converted to ground acceleration, velocity or displacement."""
    from minequake.operators import response as rp
    t = _with_sensor(spark, root, _traces(spark, root))
    return t.select("event_id", "kind", "sensor", "channel", "start_time", "sample_rate", F.lit(output).alias("output"),
                    rp.remove_response(F.col("samples"), F.col("sample_rate"), F.col("calib"), F.col("motion"),
                                       F.col("resonance_hz"), F.col("damping"), output, water_level_db).alias("samples"))


def peak_motion_report(spark: SparkSession, root: str, vp: float = 5800.0, vs: float = 3400.0) -> DataFrame:
    """Peak ground velocity, acceleration and displacement per event and sensor.

    Fixed-length traces without NaN or silence are converted to each motion,
    combined per sensor into a composite and their absolute peaks taken. Rays
    run straight from the catalog location to the sensor; angles are degrees.
    """
    from minequake.functions.geometry import azimuth, takeoff
    from minequake.functions.time import to_epoch_ns
    from minequake.operators import response as rp
    t = tr.drop_dead_traces(_traces(spark, root).where(F.col("kind") == "fixed"))
    t = _with_sensor(spark, root, t)
    peaks = {}
    for out, name in (("velocity", "ppv"), ("acceleration", "ppa"), ("displacement", "ppd")):
        conv = t.select("event_id", "kind", "sensor", "channel", "start_time",
                        rp.remove_response(F.col("samples"), F.col("sample_rate"), F.col("calib"), F.col("motion"),
                                           F.col("resonance_hz"), F.col("damping"), out).alias("samples"))
        comp = tr.composite(conv)
        peaks[name] = comp.select("event_id", "sensor", F.array_max(F.transform("samples", lambda x: F.abs(x))).alias(name))
    p = peaks["ppv"].join(peaks["ppa"], ["event_id", "sensor"]).join(peaks["ppd"], ["event_id", "sensor"])
    c = load(spark, root, "event_catalog").where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull())
    s = load(spark, root, "sensors").select("sensor", F.col("x").alias("sensor_x"), F.col("y").alias("sensor_y"),
                                            F.col("z").alias("sensor_z"))
    j = p.join(c.select("event_id", "time_utc", F.col("x").alias("event_x"), F.col("y").alias("event_y"),
                        F.col("z").alias("event_z"), "magnitude", "static_stress_drop", "energy"), "event_id") \
        .join(s, "sensor")
    dist = distance3d(F.col("event_x"), F.col("event_y"), F.col("event_z"), F.col("sensor_x"), F.col("sensor_y"),
                      F.col("sensor_z"))
    j = j.withColumn("euclidean_distance", dist)
    return j.select("event_id", "sensor", (to_epoch_ns(F.col("time_utc"))).alias("time_epoch"), "time_utc",
                    "event_x", "event_y", "event_z", "sensor_x", "sensor_y", "sensor_z", "magnitude",
                    "euclidean_distance", F.col("euclidean_distance").alias("distance"),
                    F.col("euclidean_distance").alias("p_ray_length"), F.col("euclidean_distance").alias("s_ray_length"),
                    F.coalesce(F.degrees(azimuth(F.col("event_x") - F.col("sensor_x"), F.col("event_y") - F.col("sensor_y"))),
                               F.lit(0.0)).alias("back_azimuth"),
                    F.coalesce(F.degrees(takeoff(F.col("sensor_z") - F.col("event_z"), F.col("euclidean_distance"))),
                               F.lit(0.0)).alias("takeoff_angle"),
                    "ppv", "ppa", "ppd", "static_stress_drop", "energy")


def resample_traces(spark: SparkSession, root: str, max_gap_periods: float = 1.5,
                    max_fill_s: float = 60.0) -> DataFrame:
    """Continuous recordings of every sensor channel on an even, day-anchored
    grid by linear interpolation; long gaps and lost samples are NaN."""
    return rc.resample(_rec(spark, root), max_gap_periods, max_fill_s)


def export_waveform_files(spark: SparkSession, root: str, out: str | None = None, kind: str = "fixed",
                          per_sensor: bool = False) -> DataFrame:
    """Write each event's waveforms of one kind as a miniSEED file (or one file
    per event and sensor) and return the manifest. ``out`` defaults to a new
    folder below the shared checkpoint folder."""
    from minequake.session import scratch_path
    from minequake.sources import waveform_files as wf
    path = out or scratch_path(spark, "waveform-files")
    t = _traces(spark, root).where(F.col("kind") == kind)
    return wf.write_waveform_files(t, path, per_sensor)

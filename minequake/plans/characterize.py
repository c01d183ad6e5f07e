"""Characterization jobs: picks, pulse measures, spectra, energy, moment
magnitude and focal mechanisms of events, from their two-second waveforms.

Arrivals and origins come from the upstream feed (current version of each
event, preferred origin); traces are the ``fixed`` event waveforms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minequake.functions.geometry import azimuth, distance3d, takeoff
from minequake.operators import characterize as ch
from minequake.operators import events as ev
from minequake.operators import grid as gr
from minequake.session import written
from minequake.tables import load


def _traces(spark, root, kind: str = "fixed"):
    return load(spark, root, "event_traces").where(F.col("kind") == kind)


def _current(spark, root) -> DataFrame:
    """Current upstream versions carrying only what the waveform jobs use, so the
    scan reads neither magnitudes nor class scores."""
    feed = load(spark, root, "quake_events").select("event_id", "modified_at", "preferred_origin_id", "origins",
                                                    "picks")
    return ev.current_versions(feed)


def _origins(cur: DataFrame) -> DataFrame:
    o = cur.withColumn("_origin", ev.preferred_origin(cur)).where(F.col("_origin").isNotNull())
    return o.select("event_id", F.col("_origin.x").alias("ox"), F.col("_origin.y").alias("oy"),
                    F.col("_origin.z").alias("oz"), F.col("_origin.time").alias("origin_time"))


def measures(spark: SparkSession, root: str, window_s: float = 0.05, cur: DataFrame | None = None) -> DataFrame:
    """Every waveform measure per arrival of the current upstream events."""
    cur = _current(spark, root) if cur is None else cur
    arr = ev.resolve_arrivals(cur).where(F.col("phase").isin("P", "S") & F.col("pick_time").isNotNull()) \
        .select("event_id", "sensor", "arrival_id", "phase", "pick_time")
    return ch.measure_arrivals(_traces(spark, root), arr, _origins(cur), load(spark, root, "sensors"), window_s)


def measure_amplitudes(spark: SparkSession, root: str) -> DataFrame:
    """Polarity, peak displacement and displacement-pulse area of the first pulse
    after each arrival (P polarity along the ray: +1 away from the source)."""
    return measures(spark, root).select("event_id", "arrival_id", "sensor", "phase", "pick_time", "distance",
                                        "polarity", "peak_displacement", "pulse_area", "pulse_duration")


def fit_spectra(spark: SparkSession, root: str) -> DataFrame:
    """Low-frequency plateau and corner frequency of each arrival's displacement spectrum."""
    return measures(spark, root).select("event_id", "arrival_id", "sensor", "phase", "distance", "plateau",
                                        "corner_frequency", "spectral_misfit")


def radiated_energy(spark: SparkSession, root: str, vp: float = gr.VP, vs: float = gr.VS) -> DataFrame:
    """P, S and total radiated energy per event (joules)."""
    return ch.radiated_energy(measures(spark, root), vp, vs)


def moment_magnitude(spark: SparkSession, root: str, domain: str = "frequency", vp: float = gr.VP,
                     vs: float = gr.VS) -> DataFrame:
    """Seismic moment and moment magnitude per event from triaxial sensors."""
    return ch.moment_magnitude(measures(spark, root), domain, vp, vs)


def polarities(spark: SparkSession, root: str) -> DataFrame:
    """P first-motion polarities with the ray's azimuth and take-off angle (degrees)."""
    cur = _current(spark, root)
    m = measures(spark, root, cur=cur).where(F.col("phase") == "P").select("event_id", "sensor", "polarity")
    s = load(spark, root, "sensors").select("sensor", F.col("x").alias("sx"), F.col("y").alias("sy"),
                                            F.col("z").alias("sz"))
    j = m.join(_origins(cur), "event_id").join(gr.checked_broadcast(s), "sensor")
    length = distance3d(F.col("ox"), F.col("oy"), F.col("oz"), F.col("sx"), F.col("sy"), F.col("sz"))
    return j.select("event_id", "sensor", "polarity",
                    F.degrees(F.when(length > 0, azimuth(F.col("sx") - F.col("ox"), F.col("sy") - F.col("oy"))))
                    .alias("azimuth"),
                    F.degrees(takeoff(F.col("sz") - F.col("oz"), length)).alias("takeoff_angle"))


def focal_mechanism(spark: SparkSession, root: str, step: float = 10.0, min_polarities: int = 4) -> DataFrame:
    """Strike, dip and rake of the double couple with the fewest first-motion misfits."""
    return ch.focal_mechanism(polarities(spark, root), step, min_polarities)


def pick_phases(spark: SparkSession, root: str, vp: float = gr.VP, vs: float = gr.VS, search_s: float = 0.5,
                before_s: float = 0.010, after_s: float = 0.015) -> DataFrame:
    """P and S onsets per event and sensor near the arrivals predicted from the
    catalog location and time by straight rays. The catalog time can be off by
    a few tenths of a second, hence the wide P search; S is then sought around
    the P pick plus the predicted S - P delay."""
    c = load(spark, root, "event_catalog").where(F.col("x").isNotNull() & F.col("y").isNotNull()
                                                 & F.col("z").isNotNull())
    t = _traces(spark, root)
    pairs = t.select("event_id", "sensor").distinct().join(c.select("event_id", "time_utc", "x", "y", "z"),
                                                           "event_id")
    s = load(spark, root, "sensors").select("sensor", F.col("x").alias("sx"), F.col("y").alias("sy"),
                                            F.col("z").alias("sz"))
    p = pairs.join(gr.checked_broadcast(s), "sensor")
    d = distance3d(F.col("x"), F.col("y"), F.col("z"), F.col("sx"), F.col("sy"), F.col("sz"))
    us = F.unix_micros("time_utc")
    p = p.select("event_id", "sensor",
                 F.timestamp_micros(us + F.round(d / vp * 1e6).cast("bigint")).alias("p_time"),
                 F.timestamp_micros(us + F.round(d / vs * 1e6).cast("bigint")).alias("s_time"))
    return ch.pick_phases(t, p, search_s, before_s, after_s)


def locate_by_stacking(spark: SparkSession, root: str, decimate_hz: float = 500.0) -> DataFrame:
    """Location, origin time and normalized stacked power per event from its
    two-second waveforms."""
    from minequake.operators import stacking as st
    return st.locate_by_stacking(_traces(spark, root), load(spark, root, "sensors"), decimate_hz=decimate_hz)


def longest_traces(spark: SparkSession, root: str) -> DataFrame:
    """Per event, sensor and channel, its longest waveform of any kind."""
    t = load(spark, root, "event_traces")
    dur = F.size("samples") / F.col("sample_rate")
    g = t.groupBy("event_id", "sensor", "channel").agg(
        F.max_by(F.struct("kind", "start_time", "sample_rate", "samples"), dur).alias("_t"))
    return g.select("event_id", "sensor", "channel", "_t.*")


def elect_window(spark: SparkSession, root: str, offsets=(-1.5, -0.5, 0.5, 1.5), seconds: float = 2.0,
                 low: float = 60.0, high: float = 500.0) -> DataFrame:
    """Per event: locate in each two-second window starting at the catalog time
    plus an offset, after a 60-500 Hz band-pass, and keep the window with the
    highest normalized power (ties: earliest offset).

    Each sensor channel contributes its longest waveform; the part of a window it
    does not cover is zero."""
    from minequake.operators import stacking as st
    from minequake.operators import traces as tr
    from minequake.operators.response import bandpass
    c = load(spark, root, "event_catalog").select("event_id", "time_utc")
    t = longest_traces(spark, root).join(c, "event_id")
    t = t.withColumn("offset", F.explode(F.array(*[F.lit(float(o)) for o in offsets])))
    lo = F.timestamp_micros(F.unix_micros("time_utc") + (F.col("offset") * 1e6).cast("bigint"))
    hi = F.timestamp_micros(F.unix_micros("time_utc") + ((F.col("offset") + seconds) * 1e6).cast("bigint"))
    t = t.withColumn("_w", tr.trim(tr.fill_nan(F.col("samples")), F.col("start_time"), F.col("sample_rate"), lo, hi,
                                   pad=True))
    t = t.select("event_id", "offset", "sensor", "channel", F.col("_w.start_time").alias("start_time"),
                 "sample_rate", bandpass(F.col("_w.samples"), F.col("sample_rate"), low, high).alias("samples"))
    loc = st.locate_by_stacking(t, load(spark, root, "sensors"), keys=("event_id", "offset"))
    best = loc.groupBy("event_id").agg(
        F.max_by(F.struct("offset", "x", "y", "z", "origin_time", "power", "n_sensors"),
                 F.struct("power", (-F.col("offset")).alias("_o"))).alias("_b"))
    return best.select("event_id", "_b.*")


def context_from_arrivals(spark: SparkSession, root: str, pad_s: float = 10.0, taper_fraction: float = 0.05,
                          taper_s: float = 0.005) -> DataFrame:
    """Per upstream event: the context traces of the sensor with the smallest
    arrival distance among sensors that have one, linearly detrended, tapered
    and zero-padded to ``pad_s`` before and after the preferred origin time."""
    from minequake.operators import traces as tr
    cur = _current(spark, root)
    arr = ev.resolve_arrivals(cur).where(F.col("distance").isNotNull()).select("event_id", "sensor", "distance")
    ctx = _traces(spark, root, "context")
    have = ctx.select("event_id", "sensor").distinct()
    best = arr.join(have, ["event_id", "sensor"]).groupBy("event_id").agg(
        F.min_by(F.struct("sensor", "distance"), F.struct("distance", "sensor")).alias("_b"))
    best = best.select("event_id", "_b.sensor", "_b.distance").join(_origins(cur).select("event_id", "origin_time"),
                                                                   "event_id")
    t = ctx.join(best, ["event_id", "sensor"])
    prepared = tr.taper(tr.detrend(F.col("samples"), "linear"), F.col("sample_rate"), taper_fraction, taper_s)
    lo = F.timestamp_micros(F.unix_micros("origin_time") - int(pad_s * 1e6))
    hi = F.timestamp_micros(F.unix_micros("origin_time") + int(pad_s * 1e6))
    t = t.withColumn("_p", prepared)
    t = t.withColumn("_c", tr.trim(F.col("_p"), F.col("start_time"), F.col("sample_rate"), lo, hi, pad=True))
    return t.select("event_id", "sensor", "channel", "distance", "origin_time", "sample_rate",
                    F.col("_c.start_time").alias("start_time"), F.col("_c.samples").alias("samples"))


def event_results(measures: DataFrame, origins: DataFrame, sensors: DataFrame, vp: float, vs: float) -> DataFrame:
    """Moment, magnitude, corner frequency, phase energies and mechanism per event of ``origins``; null where not measured."""
    pos = sensors.select("sensor", F.col("x").alias("sx"), F.col("y").alias("sy"), F.col("z").alias("sz"))
    mw = ch.moment_magnitude(measures, "frequency", vp, vs).select("event_id", "seismic_moment", "moment_magnitude")
    en = ch.radiated_energy(measures, vp, vs).select("event_id", "energy_p", "energy_s")
    fc = measures.where(F.col("n_channels") == 3).groupBy("event_id").agg(F.median("corner_frequency").alias("corner_frequency"))
    pol = measures.where(F.col("phase") == "P").select("event_id", "sensor", "polarity") \
        .join(origins, "event_id").join(gr.checked_broadcast(pos), "sensor")
    length = distance3d(F.col("ox"), F.col("oy"), F.col("oz"), F.col("sx"), F.col("sy"), F.col("sz"))
    pol = pol.select("event_id", "polarity",
                     F.degrees(F.when(length > 0, azimuth(F.col("sx") - F.col("ox"), F.col("sy") - F.col("oy"))))
                     .alias("azimuth"), F.degrees(takeoff(F.col("sz") - F.col("oz"), length)).alias("takeoff_angle"))
    mech = ch.focal_mechanism(pol).select("event_id", "strike", "dip", "rake")
    out = origins.select("event_id")
    for part in (mw, en, fc, mech):
        out = out.join(part, "event_id", "left")
    return out


def characterize_events(spark: SparkSession, root: str, out: str | None = None, vp: float = gr.VP,
                        vs: float = gr.VS, min_snr_db: float = 3.0, grid: gr.Grid = gr.Grid(),
                        processed_at=None) -> DataFrame:
    """The full characterization of stored catalog events from their waveforms.

    Picks near the catalog's predicted arrivals (at least ``min_snr_db``) relocate
    each event by grid search; the picks then serve as arrivals for the pulse,
    spectrum and energy measures at the new location, giving moment magnitude,
    corner frequency, phase energies, source parameters and a focal mechanism.
    Events without usable picks keep their location; measures left empty keep the
    stored values. Returns the updated rows of the events that had picks, with
    ``strike``, ``dip`` and ``rake`` added. With ``out`` the merged catalog is written as a new snapshot
    below ``out/catalog`` and the straight rays below ``out/rays``.
    """
    from minequake.operators import catalog as cat
    from minequake.sources import catalog_io
    catalog = load(spark, root, "event_catalog")
    sensors = load(spark, root, "sensors")
    # Picks, locations and measures each feed several results, so they are computed once and stored.
    picks = written(pick_phases(spark, root, vp, vs).where(F.col("snr_db") >= min_snr_db), "picks")
    pos = sensors.select("sensor", F.col("x").alias("sx"), F.col("y").alias("sy"), F.col("z").alias("sz"))
    p = picks.select("event_id", "sensor", "phase", F.unix_micros("pick_time").alias("pick_us")) \
        .join(gr.checked_broadcast(pos), "sensor")
    loc = written(gr.grid_search_picks(p, grid, vp, vs), "locations")
    npick = picks.groupBy("event_id").agg(F.count(F.lit(1)).cast("int").alias("_npick"))
    base = catalog.select("event_id", "time_utc", "x", "y", "z").join(
        loc.select("event_id", F.col("x").alias("_lx"), F.col("y").alias("_ly"), F.col("z").alias("_lz"),
                   F.col("origin_time").alias("_lt")), "event_id", "left")
    origins = base.select("event_id", F.coalesce("_lx", "x").alias("ox"), F.coalesce("_ly", "y").alias("oy"),
                          F.coalesce("_lz", "z").alias("oz"), F.coalesce("_lt", "time_utc").alias("origin_time"))
    arrivals = picks.select("event_id", "sensor", F.concat_ws(":", "event_id", "sensor", "phase").alias("arrival_id"),
                            "phase", "pick_time")
    m = written(ch.measure_arrivals(_traces(spark, root), arrivals, origins.drop("origin_time"), sensors), "measures")
    results = event_results(m, origins, sensors, vp, vs).withColumnsRenamed(
        {"seismic_moment": "_m0", "energy_p": "_ep", "energy_s": "_es", "corner_frequency": "_fc"})
    stamp = F.current_timestamp() if processed_at is None else F.lit(processed_at).cast("timestamp")
    j = catalog.join(origins, "event_id", "left").join(npick, "event_id").join(results, "event_id", "left")
    has_mw = F.col("moment_magnitude").isNotNull()
    j = j.withColumn("time_utc", F.coalesce("origin_time", "time_utc")) \
        .withColumn("x", F.coalesce("ox", "x")).withColumn("y", F.coalesce("oy", "y")).withColumn("z", F.coalesce("oz", "z")) \
        .withColumn("npick", F.coalesce("_npick", "npick")) \
        .withColumn("magnitude", F.when(has_mw, F.col("moment_magnitude")).otherwise(F.col("magnitude"))) \
        .withColumn("magnitude_type", F.when(has_mw, F.lit("Mw")).otherwise(F.col("magnitude_type"))) \
        .withColumn("seismic_moment", F.coalesce("_m0", "seismic_moment")) \
        .withColumn("corner_frequency", F.coalesce("_fc", "corner_frequency")) \
        .withColumn("energy_p", F.coalesce("_ep", "energy_p")).withColumn("energy_s", F.coalesce("_es", "energy_s")) \
        .withColumn("modified_at", stamp)
    sp = cat.source_parameters(j, vs=vs)
    j = j.drop("energy", "potency", "static_stress_drop", "apparent_stress").join(sp, "event_id")
    updated = j.select(*catalog.columns, "strike", "dip", "rake")
    if out:
        import os
        catalog_io.write_snapshot(catalog_io.upsert(catalog, updated, "event_id"), os.path.join(out, "catalog"))
        rays = m.select("event_id", "sensor", "phase", "distance").join(origins, "event_id") \
            .withColumn("travel_time", F.col("distance") / F.when(F.col("phase") == "P", F.lit(vp)).otherwise(F.lit(vs)))
        catalog_io.write_snapshot(rays.select("event_id", "sensor", "phase", "distance", "travel_time"),
                                  os.path.join(out, "rays"))
    return updated


def estimate_orientation(spark: SparkSession, root: str, window_s: float = 0.015, n_grid: int = 100) -> DataFrame:
    """Horizontal axes of each triaxial sensor from the P picks of the upstream
    feed and the two-second waveforms; uniaxial sensors keep their cosines."""
    from minequake.operators import orientation as ori
    cur = _current(spark, root)
    picks = ev.resolve_arrivals(cur).where((F.col("phase") == "P") & F.col("pick_time").isNotNull()) \
        .select("event_id", "sensor", "pick_time").dropDuplicates(["event_id", "sensor"])
    return ori.estimate_orientation(_traces(spark, root), picks, _origins(cur).drop("origin_time"),
                                    load(spark, root, "sensors"), window_s, n_grid=n_grid)

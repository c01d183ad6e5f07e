"""Catalog jobs: scans, reports, exports, comparisons with the upstream feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minequake import SITE_TZ
from minequake.functions.time import iso_millis, look_back, to_epoch_ns, to_local
from minequake.operators import catalog as cat
from minequake.operators import events as ev
from minequake.sources import catalog_io
from minequake.tables import load, scalar


def _catalog(spark, root):
    return load(spark, root, "event_catalog")


def _span(df: DataFrame, col: str):
    """(earliest, latest) of a time column: one aggregate row."""
    row = df.agg(F.min(col), F.max(col)).first()
    return row[0], row[1]


def _first_half(df: DataFrame, col: str):
    lo, hi = _span(df, col)
    if lo is None:
        return None, None
    return lo, lo + (hi - lo) / 2


def _upstream(spark, root):
    return ev.current_versions(load(spark, root, "quake_events"))


def magnitude_histogram(spark: SparkSession, root: str, bin: str = "d",
                        tz: str = SITE_TZ) -> DataFrame:
    """Accepted seismic events per local day (or week, month) in four magnitude classes."""
    return cat.magnitude_histogram(_catalog(spark, root), bin=bin, tz=tz)


def magnitude_frequency(spark: SparkSession, root: str, tz: str = SITE_TZ) -> DataFrame:
    """Completeness magnitude, b-value and a-value of accepted seismic events per local month."""
    return cat.magnitude_frequency(_catalog(spark, root), tz)


def scan_catalog(spark: SparkSession, root: str, start=None, end=None,
                 event_type="seismic event", statuses=("accepted", "rejected"),
                 mode=None) -> DataFrame:
    """Catalog events in a UTC time range (null bounds open) with optional type,
    statuses and mode."""
    out = cat.scan_catalog(_catalog(spark, root), start, end, event_type,
                           list(statuses) if statuses is not None else None, mode)
    return out.select("event_id", "time_utc", "event_type", "status", "evaluation_mode",
                      "magnitude")


def flag_for_reprocessing(spark: SparkSession, root: str, start=None, end=None,
                          event_type="seismic event", status=None,
                          out: str | None = None) -> DataFrame:
    """Mark catalog events in a range for processing again; optionally write the
    flagged catalog as a new snapshot under ``out``.

    Without bounds the range is the first half of the catalog's time span.
    """
    if start is None or end is None:
        start, end = _first_half(_catalog(spark, root), "time_utc")
    flagged = cat.flag_for_reprocessing(_catalog(spark, root), start, end, event_type, status)
    if out:
        catalog_io.write_snapshot(flagged, out)
    return flagged.select("event_id", "time_utc", "event_type", "status", "requeue")


def newest_events(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """The latest catalog events, newest first."""
    return cat.newest_first(_catalog(spark, root), limit)


def source_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Energy, potency, stress drop and apparent stress of each catalog event."""
    return cat.source_parameters(_catalog(spark, root))


def event_time_formats(spark: SparkSession, root: str, tz: str = SITE_TZ) -> DataFrame:
    """Epoch nanoseconds, site time, ISO millisecond text and a one-month look-back."""
    c = _catalog(spark, root)
    return c.select("event_id", to_epoch_ns(F.col("time_utc")).alias("epoch_ns"),
                    to_local(F.col("time_utc"), tz).alias("local_time"),
                    iso_millis(F.col("time_utc")).alias("iso_ms"),
                    look_back(F.col("time_utc"), 1, "m").alias("back_1m"))


def label_blasts(spark: SparkSession, root: str, windows=((6, 8), (17, 19)),
                 tz: str = SITE_TZ) -> DataFrame:
    """Blasts relabelled underground or other by local hour against blasting windows."""
    c = _catalog(spark, root)
    return c.select("event_id", "event_type",
                    ev.label_blasts(F.col("event_type"), F.col("time_utc"), windows, tz)
                    .alias("new_type"))


def map_event_types(spark: SparkSession, root: str) -> DataFrame:
    """QuakeML label of each catalog event type, and the site label it maps back to."""
    types = _catalog(spark, root).select("event_type").distinct()
    out = ev.map_event_types(types, ev.event_type_lookup(spark))
    return out.select("event_type", "quakeml_label", "site_back")


def export_event_catalog(spark: SparkSession, root: str, start=None, end=None,
                         tz: str = SITE_TZ, out: str | None = None) -> DataFrame:
    """22-column export of accepted seismic events between two site times; with
    ``out`` it is written as one CSV file with a header.

    Without bounds the range is the whole catalog span in site time.
    """
    if start is None or end is None:
        local = _catalog(spark, root).select(to_local(F.col("time_utc"), tz).alias("t"))
        start, end = _span(local, "t")
    df = catalog_io.export_catalog(_catalog(spark, root), start, end, tz)
    if out:
        catalog_io.write_single_csv(df, out)
    return df


def export_recent_catalog(spark: SparkSession, root: str, as_of=None, amount: int = 2,
                          unit: str = "w", out: str | None = None) -> DataFrame:
    """Export over a calendar look-back ending at ``as_of`` (default: the latest event);
    with ``out`` the file is rewritten only when its content changed."""
    c = _catalog(spark, root)
    if as_of is None:
        as_of = scalar(c.agg(F.max("time_utc")))
    df = catalog_io.export_recent_catalog(c, as_of, amount, unit)
    if out:
        catalog_io.write_if_changed(spark, df, out, catalog_io.write_single_csv)
    return df


def new_events(spark: SparkSession, root: str) -> DataFrame:
    """Upstream event ids not yet in the catalog."""
    ids = load(spark, root, "quake_events").select("event_id").distinct()
    return cat.new_events(ids, _catalog(spark, root))


def without_neighbor(spark: SparkSession, root: str, tolerance: float | None = 0.5) -> DataFrame:
    """Upstream events with no stored event within the tolerance (seconds)."""
    flat = ev.flatten_events(_upstream(spark, root)).where(F.col("time_utc").isNotNull()) \
        .select("event_id", "time_utc")
    return cat.without_neighbor(flat, _catalog(spark, root), tolerance)


def catalog_drift(spark: SparkSession, root: str) -> DataFrame:
    """Time, location and magnitude differences per event id between feed and catalog."""
    return cat.catalog_drift(ev.flatten_events(_upstream(spark, root)), _catalog(spark, root))


def backfill_magnitudes(spark: SparkSession, root: str, max_gap: float = 5.0,
                        out: str | None = None) -> DataFrame:
    """Magnitude of the nearest upstream event within ``max_gap`` seconds per local event.

    With ``out`` the matched magnitude and origin are appended to each event's
    arrays (the magnitude becoming preferred) and written as a snapshot.
    """
    res = cat.backfill_magnitudes(_catalog(spark, root), _upstream(spark, root), max_gap)
    if out:
        patched = res.where(F.col("source_id").isNotNull()).select(
            "event_id", F.col("_magnitude.magnitude_id").alias("preferred_magnitude_id"),
            F.array("_magnitude").alias("added_magnitudes"), F.array("_origin").alias("added_origins"))
        catalog_io.write_snapshot(patched, out)
    return res.select("event_id", "source_id", "gap_seconds", "old_magnitude", "new_magnitude")


def reconcile_upstream_catalog(spark: SparkSession, root: str, as_of=None, days: float = 30.0,
                               tolerance: float = 0.5, out: str | None = None) -> DataFrame:
    """Skip, reinstate or ingest each reviewed upstream event against the catalog.

    ``as_of`` defaults to the latest upstream modification. With ``out`` the
    repaired catalog (reinstated rows set to preliminary, missed events added)
    is written as a new snapshot.
    """
    up = _upstream(spark, root)
    c = _catalog(spark, root)
    if as_of is None:
        as_of = scalar(load(spark, root, "quake_events").agg(F.max("modified_at")))
    actions = cat.reconcile_catalogs(up, c, as_of, days, tolerance)
    if out:
        reinstate = actions.where(F.col("action") == "reinstate").select(
            F.col("target_id").alias("event_id")).distinct()
        fixed = c.join(reinstate.withColumn("_r", F.lit(True)), "event_id", "left") \
            .withColumn("status", F.when(F.col("_r"), F.lit("preliminary"))
                        .otherwise(F.col("status"))).drop("_r")
        missed = actions.where(F.col("action") == "ingest").select("event_id")
        ingest = ev.flatten_events(up).join(missed, "event_id", "left_semi") \
            .select("event_id", "time_utc", "x", "y", "z", "event_type", "evaluation_mode",
                    "magnitude", F.lit("preliminary").alias("status"))
        ingest = ingest.withColumn("force_accept", F.lit(True)) \
            .withColumn("force_automatic", F.lit(True)).withColumn("force_send", F.lit(True))
        catalog_io.write_snapshot(catalog_io.upsert(fixed, ingest, "event_id", "ignore"), out)
    return actions


def upsert_catalog(spark: SparkSession, root: str, on_match: str = "replace",
                   out: str | None = None) -> DataFrame:
    """Merge flattened upstream events into the catalog by id as a new snapshot."""
    target = _catalog(spark, root).select("event_id", "time_utc", "x", "y", "z", "magnitude",
                                           "event_type", "evaluation_mode", "status")
    updates = ev.flatten_events(_upstream(spark, root)).select(
        "event_id", "time_utc", "x", "y", "z", "magnitude", "event_type", "evaluation_mode",
        F.lit("accepted").alias("status"))
    merged = catalog_io.upsert(target, updates, "event_id", on_match)
    if out:
        catalog_io.write_snapshot(merged, out)
    return merged



def recover_late_events(spark: SparkSession, root: str, as_of=None, days: float = 1.0, tolerance: float = 0.5,
                        force_accept: bool = False, force_automatic: bool = False) -> DataFrame:
    """Late data: the reviewed upstream events of ``[as_of - days, as_of - 1 h]``
    that the catalog missed, routed with the force flags, ready to ingest.
    ``as_of`` defaults to the latest upstream modification."""
    up = _upstream(spark, root)
    if as_of is None:
        as_of = scalar(load(spark, root, "quake_events").agg(F.max("modified_at")))
    actions = cat.reconcile_catalogs(up, _catalog(spark, root), as_of, days, tolerance)
    missed = up.join(actions.where(F.col("action") == "ingest").select("event_id"), "event_id", "left_semi")
    return ev.route_events(missed, force_accept, force_automatic)

"""Operators over the nested upstream event feed (one event object per row).

An event carries origins, magnitudes and picks as arrays; array order is
meaningful (first origin, last magnitude). The feed re-sends an event when it
changes, so most operators start from :func:`current_versions`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minequake.functions.time import seconds_between, to_local

BLAST_TYPES = ("blast", "underground blast", "other blast")
"""Event types that denote blasting."""

SEISMIC_TYPES = ("seismic event", "unknown")
"""Event types stored as preliminary and processed further."""


def current_versions(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the version with the greatest ``modified_at``.

    Rows tied on ``(event_id, modified_at)`` are identical copies, so any of
    them is the answer. ``max_by`` aggregates partially before the shuffle, so a
    heavily re-sent event costs one row per map task, not one row per copy.
    """
    cols = [c for c in events.columns if c != "event_id"]
    latest = (events.groupBy("event_id")
              .agg(F.max_by(F.struct(*cols), F.col("modified_at")).alias("_v")))
    return latest.select("event_id", *[F.col(f"_v.{c}").alias(c) for c in cols])


def preferred_origin(events: DataFrame) -> Column:
    """The origin whose id is the preferred one, else the first; null without origins."""
    chosen = F.filter("origins", lambda o: o["origin_id"] == F.col("preferred_origin_id"))
    return F.coalesce(F.try_element_at(chosen, F.lit(1)), F.try_element_at("origins", F.lit(1)))


def preferred_magnitude(events: DataFrame) -> Column:
    """The magnitude whose id is the preferred one, else the last; null without any."""
    chosen = F.filter("magnitudes", lambda m: m["magnitude_id"] == F.col("preferred_magnitude_id"))
    return F.coalesce(F.try_element_at(chosen, F.lit(1)), F.try_element_at("magnitudes", F.lit(-1)))


def with_preferred(events: DataFrame) -> DataFrame:
    """Adds ``_origin`` and ``_magnitude`` struct columns (the preferred choices);
    ``_magnitude`` only when the rows carry magnitudes."""
    out = events.withColumn("_origin", preferred_origin(events))
    if "magnitudes" in events.columns:
        out = out.withColumn("_magnitude", preferred_magnitude(events))
    return out


def flatten_events(events: DataFrame) -> DataFrame:
    """Flat event rows from current versions: preferred (else first) origin and
    preferred (else last) magnitude as plain columns."""
    ev = with_preferred(events)
    return ev.select(
        "event_id", "event_type",
        F.col("_origin.time").alias("time_utc"),
        F.col("_origin.x").alias("x"), F.col("_origin.y").alias("y"), F.col("_origin.z").alias("z"),
        F.col("_origin.evaluation_mode").alias("evaluation_mode"),
        F.col("_origin.evaluation_status").alias("evaluation_status"),
        F.col("_magnitude.mag").alias("magnitude"),
        F.col("_magnitude.magnitude_type").alias("magnitude_type"),
        F.coalesce(F.size("_origin.arrivals"), F.lit(0)).cast("int").alias("n_arrivals"),
    )


def resolve_arrivals(events: DataFrame) -> DataFrame:
    """One row per arrival of the preferred origin, with its pick's sensor and time.

    Arrivals are matched to picks of the same event, so the lookup stays inside
    one event row; an arrival without a matching pick drops out.
    """
    ev = with_preferred(events)
    exploded = ev.select("event_id", "picks", F.posexplode("_origin.arrivals").alias("_pos", "_a"))
    pick = F.try_element_at(
        F.filter("picks", lambda p: p["pick_id"] == F.col("_a.pick_id")), F.lit(1))
    return (exploded.withColumn("_p", pick)
            .where(F.col("_p").isNotNull())
            .select("event_id", (F.col("_pos") + 1).cast("int").alias("position"),
                    F.col("_a.arrival_id").alias("arrival_id"), F.col("_a.pick_id").alias("pick_id"),
                    F.col("_a.phase").alias("phase"), F.col("_p.sensor").alias("sensor"),
                    F.col("_p.time").alias("pick_time"), F.col("_a.distance").alias("distance"),
                    F.col("_a.time_residual").alias("time_residual")))


def is_reviewed(events: DataFrame) -> Column:
    """Whether an analyst reviewed the event: origin mode not automatic (null: no) and arrivals present."""
    origin = preferred_origin(events)
    return F.coalesce((origin["evaluation_mode"] != "automatic") & (F.size(origin["arrivals"]) > 0), F.lit(False))


def reviewed_events(events: DataFrame) -> DataFrame:
    """Events an analyst reviewed, with their preferred origin."""
    return (with_preferred(events.where(is_reviewed(events)))
            .select("event_id", F.col("_origin.origin_id").alias("origin_id"),
                    F.col("_origin.evaluation_mode").alias("evaluation_mode"),
                    F.size("_origin.arrivals").cast("int").alias("n_arrivals")))


def origin_shift(events: DataFrame) -> DataFrame:
    """Distance and time between the preferred origin and the first origin."""
    pref = F.try_element_at(
        F.filter("origins", lambda o: o["origin_id"] == F.col("preferred_origin_id")), F.lit(1))
    ev = events.select("event_id", pref.alias("p"), F.try_element_at("origins", F.lit(1)).alias("f"))
    ev = ev.where(F.col("p").isNotNull())
    shift = F.sqrt((F.col("p.x") - F.col("f.x")) ** 2 + (F.col("p.y") - F.col("f.y")) ** 2
                   + (F.col("p.z") - F.col("f.z")) ** 2)
    return ev.select("event_id", shift.alias("shift_m"),
                     seconds_between(F.col("p.time"), F.col("f.time")).alias("dt_seconds"))


def _ranked_classes(scores: Column) -> Column:
    """Class entries sorted by score descending (nulls last), then label ascending."""
    entries = F.map_entries(scores)

    def cmp(a, b):
        sa, sb = a["value"], b["value"]
        by_score = (F.when(sa.isNull() & sb.isNull(), F.lit(0))
                    .when(sa.isNull(), F.lit(1)).when(sb.isNull(), F.lit(-1))
                    .when(sa > sb, F.lit(-1)).when(sa < sb, F.lit(1)).otherwise(F.lit(0)))
        by_label = F.when(a["key"] < b["key"], F.lit(-1)).when(a["key"] > b["key"], F.lit(1)) \
            .otherwise(F.lit(0))
        return F.when(by_score != 0, by_score).otherwise(by_label)

    return F.array_sort(entries, cmp)


def top_classes(events: DataFrame, k: int = 2) -> DataFrame:
    """Best and second-best classifier label per event, with scores."""
    ranked = events.where(F.col("class_scores").isNotNull()) \
        .select("event_id", _ranked_classes(F.col("class_scores")).alias("_r"))
    first = F.try_element_at("_r", F.lit(1))
    second = F.try_element_at("_r", F.lit(2))
    return ranked.select("event_id", first["key"].alias("first_label"),
                         first["value"].alias("first_score"), second["key"].alias("second_label"),
                         second["value"].alias("second_score"))


def top_class(scores: Column) -> Column:
    """Label with the highest score (ties: smallest label); null for null scores."""
    return F.try_element_at(_ranked_classes(scores), F.lit(1))["key"]


def gate_noise(events: DataFrame, threshold: float = 0.1, force_accept: bool = False,
               force_send: bool = False) -> DataFrame:
    """Keep events whose signal score reaches the threshold (null score kept)."""
    if force_accept or force_send:
        return events
    return events.where(F.col("signal_score").isNull() | (F.col("signal_score") >= threshold))


def label_blasts(event_type: Column, time_utc: Column, windows=((6, 8), (17, 19)),
                 tz: str = "+08:00") -> Column:
    """``blast`` becomes ``underground blast`` when the local hour falls in a
    blasting window ``[start, end)``, else ``other blast``; other types unchanged."""
    hour = F.hour(to_local(time_utc, tz))
    inside = F.lit(False)
    for start, end in windows:
        inside = inside | ((hour >= start) & (hour < end))
    return F.when(event_type == "blast",
                  F.when(inside, F.lit("underground blast")).otherwise(F.lit("other blast"))) \
        .otherwise(event_type)


def first_status(event_type: Column) -> tuple[Column, Column]:
    """``status`` and ``process`` of an event that enters the catalog with this type."""
    status = F.when(event_type.isin(*SEISMIC_TYPES), "preliminary").otherwise("rejected")
    return status.alias("status"), F.coalesce(event_type.isin(*SEISMIC_TYPES, *BLAST_TYPES), F.lit(False)).alias("process")


def route_events(events: DataFrame, force_accept: bool = False,
                 force_automatic: bool = False) -> DataFrame:
    """Status and processing flag from the event type (top class, else the feed's type)."""
    etype = F.coalesce(top_class(F.col("class_scores")), F.col("event_type"))
    ev = events.select("event_id", etype.alias("event_type"))
    status = F.when(F.col("event_type").isin(*SEISMIC_TYPES), F.lit("preliminary")) \
        .otherwise(F.lit("rejected"))
    process = F.coalesce(F.col("event_type").isin(*SEISMIC_TYPES, *BLAST_TYPES), F.lit(False))
    if force_accept:
        status = F.lit("preliminary")
    if force_automatic:
        process = F.lit(True)
    return ev.select("event_id", "event_type", status.alias("status"), process.alias("process"))


def route_events_by_likelihood(events: DataFrame, threshold: float = 0.6,
                               accepted=("seismic event",), blast=("blast",),
                               upload_only=("ore pass noise",), large: float = 2.0,
                               ignore=("blast",)) -> DataFrame:
    """Routing with a likelihood threshold, runner-up rescue, upload-only types and
    a large-magnitude override. Returns status, process and save flags."""
    ev = with_preferred(events).where(F.col("class_scores").isNotNull()) \
        .withColumn("_r", _ranked_classes(F.col("class_scores")))
    t1 = F.try_element_at("_r", F.lit(1))
    t2 = F.try_element_at("_r", F.lit(2))
    l1, s1, l2, s2 = t1["key"], t1["value"], t2["key"], t2["value"]
    h = F.lit(threshold)
    top_acc = l1.isin(*accepted)
    rules = [
        (top_acc & (s1 >= h), "preliminary", True, True),
        (top_acc, "rejected", True, True),
        (l2.isin(*accepted) & (s2 > h / 2), "rejected", True, True),
        (l1.isin(*blast), "rejected", True, True),
        (l1.isin(*upload_only) & (s1 >= h), "rejected", False, True),
        (l1.isin(*upload_only), None, False, False),
    ]
    status = F.lit("rejected")
    process = F.lit(False)
    save = F.lit(False)
    for cond, st, pr, sv in reversed(rules):
        status = F.when(F.coalesce(cond, F.lit(False)), F.lit(st).cast("string")).otherwise(status)
        process = F.when(F.coalesce(cond, F.lit(False)), F.lit(pr)).otherwise(process)
        save = F.when(F.coalesce(cond, F.lit(False)), F.lit(sv)).otherwise(save)
    etype = l1
    big = (F.col("_magnitude.mag") > large) & ~F.coalesce(l1.isin(*ignore), F.lit(False))
    big = F.coalesce(big, F.lit(False))
    return ev.select(
        "event_id",
        F.when(big, F.lit("seismic event")).otherwise(etype).alias("event_type"),
        F.when(big, F.lit("preliminary")).otherwise(status).alias("status"),
        F.when(big, F.lit(True)).otherwise(process).alias("process"),
        F.when(big, F.lit(True)).otherwise(save).alias("save"))


EVENT_TYPE_LOOKUP = [
    # Site event label -> QuakeML event type, in lookup order.
    ("seismic event", "earthquake"),
    ("blast", "explosion"),
    ("underground blast", "explosion"),
    ("other blast", "explosion"),
    ("unknown", "not reported"),
    ("noise", "other event"),
    ("drilling noise", "other event"),
    ("ore pass noise", "other event"),
    ("electrical noise", "other event"),
    ("crusher noise", "other event"),
]


def event_type_lookup(spark, entries=EVENT_TYPE_LOOKUP) -> DataFrame:
    """The label lookup as a small table with its entry order."""
    rows = [(site, qml, i) for i, (site, qml) in enumerate(entries)]
    return spark.createDataFrame(rows, "site_label string, quakeml_label string, position int")


def map_event_types(df: DataFrame, lookup: DataFrame, column: str = "event_type") -> DataFrame:
    """Adds ``quakeml_label`` (forward lookup) and ``site_back`` (reverse lookup,
    last entry wins) for ``column``. The lookup is a fixed handful of rows."""
    forward = lookup.groupBy("site_label").agg(F.min_by("quakeml_label", "position")
                                               .alias("quakeml_label"))
    reverse = lookup.groupBy("quakeml_label").agg(F.max_by("site_label", "position")
                                                  .alias("site_back"))
    out = df.join(F.broadcast(forward), df[column] == forward["site_label"], "left") \
        .drop("site_label")
    return out.join(F.broadcast(reverse), "quakeml_label", "left")

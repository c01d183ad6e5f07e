"""Bulk exchange of event objects as XML documents, with Spark's XML source.

A document is ``<events>`` holding one ``<event>`` per event with its
``<origin>`` elements (each with ``<arrival>`` elements), ``<magnitude>``,
``<pick>`` and ``<class_score label=".." score=".."/>`` elements, in the order
of the feed's arrays. Times are written with microseconds and an offset, so a
written batch reads back to exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
ROOT_TAG = "events"
ROW_TAG = "event"

ARRIVAL = T.StructType([T.StructField(n, t) for n, t in (
    ("arrival_id", T.StringType()), ("pick_id", T.StringType()), ("phase", T.StringType()),
    ("distance", T.DoubleType()), ("time_residual", T.DoubleType()))])


def _origin_type(arrivals_name: str) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in (
        ("origin_id", T.StringType()), ("time", T.TimestampType()), ("x", T.DoubleType()), ("y", T.DoubleType()),
        ("z", T.DoubleType()), ("uncertainty", T.DoubleType()), ("evaluation_mode", T.StringType()),
        ("evaluation_status", T.StringType()), (arrivals_name, T.ArrayType(ARRIVAL)))])


MAGNITUDE = T.StructType([T.StructField(n, T.StringType() if n in ("magnitude_id", "origin_id", "magnitude_type")
                                        else T.DoubleType())
                          for n in ("magnitude_id", "origin_id", "mag", "magnitude_type", "seismic_moment",
                                    "corner_frequency", "potency", "energy", "energy_p", "energy_s",
                                    "static_stress_drop", "apparent_stress")])
PICK = T.StructType([T.StructField(n, T.TimestampType() if n == "time" else T.StringType())
                     for n in ("pick_id", "sensor", "phase", "time")])
CLASS_SCORE = T.StructType([T.StructField("_label", T.StringType()), T.StructField("_score", T.DoubleType())])

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()), T.StructField("event_type", T.StringType()),
    T.StructField("preferred_origin_id", T.StringType()), T.StructField("preferred_magnitude_id", T.StringType()),
    T.StructField("origin", T.ArrayType(_origin_type("arrival"))),
    T.StructField("magnitude", T.ArrayType(MAGNITUDE)), T.StructField("pick", T.ArrayType(PICK)),
    T.StructField("modified_at", T.TimestampType()), T.StructField("signal_score", T.DoubleType()),
    T.StructField("class_score", T.ArrayType(CLASS_SCORE)),
])


def to_document_rows(events: DataFrame) -> DataFrame:
    """Feed rows in the element layout of the document."""
    origins = F.transform("origins", lambda o: F.struct(
        *[o[f].alias(f) for f in ("origin_id", "time", "x", "y", "z", "uncertainty", "evaluation_mode",
                                  "evaluation_status")],
        o["arrivals"].alias("arrival")))
    scores = F.transform(F.map_entries("class_scores"),
                         lambda e: F.struct(e["key"].alias("_label"), e["value"].alias("_score")))
    return events.select("event_id", "event_type", "preferred_origin_id", "preferred_magnitude_id",
                         origins.alias("origin"), F.col("magnitudes").alias("magnitude"),
                         F.col("picks").alias("pick"), "modified_at", "signal_score",
                         scores.alias("class_score"))


def write_event_xml(events: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write events as XML documents (one file per task) under ``path``."""
    to_document_rows(events).write.format("xml").option("rootTag", ROOT_TAG).option("rowTag", ROW_TAG) \
        .option("timestampFormat", TIME_FORMAT).mode(mode).save(path)


def read_event_xml(spark: SparkSession, path: str) -> DataFrame:
    """Read event XML documents back into the feed's row layout.

    Empty lists are absent from a document, so they read back as empty arrays;
    a missing class-score list reads back as null (an unscored event)."""
    d = spark.read.format("xml").option("rowTag", ROW_TAG).option("timestampFormat", TIME_FORMAT) \
        .schema(DOCUMENT_SCHEMA).load(path)
    empty = F.array()

    def arr(c, t):
        return F.coalesce(c, empty.cast(T.ArrayType(t)))

    origins = F.transform(arr(F.col("origin"), _origin_type("arrival")), lambda o: F.struct(
        *[o[f].alias(f) for f in ("origin_id", "time", "x", "y", "z", "uncertainty", "evaluation_mode",
                                  "evaluation_status")],
        arr(o["arrival"], ARRIVAL).alias("arrivals")))
    scores = F.when(F.col("class_score").isNotNull(), F.map_from_entries(
        F.transform("class_score", lambda e: F.struct(e["_label"].alias("key"), e["_score"].alias("value")))))
    return d.select("event_id", "event_type", "preferred_origin_id", "preferred_magnitude_id",
                    origins.alias("origins"), arr(F.col("magnitude"), MAGNITUDE).alias("magnitudes"),
                    arr(F.col("pick"), PICK).alias("picks"), "modified_at", "signal_score",
                    scores.alias("class_scores"))

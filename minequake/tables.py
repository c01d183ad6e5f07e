"""Loading the monitoring tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minequake.functions.udf import bound_batches

TABLES = (
    "sensors", "recordings", "sensor_triggers", "quake_events", "event_catalog",
    "event_traces", "allocations", "alloc_measures", "location_measures",
    "log_codes", "surveys", "heartbeats", "velocity_models", "class_weights",
    "archive_files", "failed_jobs",
)

SAMPLE_TABLES = ("event_traces", "recordings")
"""Tables with arrays of samples, whose rows are long."""


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root/name.parquet``. For samples, Python workers get small batches in this session."""
    if name in SAMPLE_TABLES:
        bound_batches(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one if nothing was written there yet."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def scalar(df: DataFrame):
    """First column of the first row of a one-row aggregate (a bounded result)."""
    row = df.first()
    return None if row is None else row[0]

"""Catalog sources and sinks: CSV exports, JSON pages, snapshots and change detection."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minequake import SITE_TZ
from minequake.functions.text import fixed2
from minequake.functions.time import iso_millis, look_back, to_local

CATALOG_COLUMNS = (
    "event_id", "time_utc", "inserted_at", "modified_at", "x", "y", "z", "uncertainty",
    "event_type", "evaluation_mode", "status", "npick", "magnitude", "magnitude_type",
    "seismic_moment", "corner_frequency", "potency", "energy", "energy_p", "energy_s",
    "static_stress_drop", "apparent_stress",
)
"""Catalog columns in export order."""

SOURCE_PARAMETERS = ("seismic_moment", "corner_frequency", "potency", "energy", "energy_p",
                     "energy_s", "static_stress_drop", "apparent_stress")


def export_catalog(catalog: DataFrame, start, end, tz: str = SITE_TZ,
                   quakeml_label: str = "earthquake") -> DataFrame:
    """The 22-column export of accepted seismic events between two local times.

    Bounds are site wall-clock times, both inclusive. Times print as ISO text
    truncated to milliseconds with ``Z``; coordinates and magnitude with two
    decimals; the type as its QuakeML label.
    """
    local = to_local(F.col("time_utc"), tz)
    rows = catalog.where((F.col("status") == "accepted") & (F.col("event_type") == "seismic event")
                         & (local >= F.lit(start).cast("timestamp"))
                         & (local <= F.lit(end).cast("timestamp")))
    out = []
    for c in CATALOG_COLUMNS:
        if c in ("time_utc", "inserted_at", "modified_at"):
            out.append(iso_millis(F.col(c), zulu=True).alias(c))
        elif c in ("x", "y", "z", "magnitude"):
            out.append(fixed2(F.col(c)).alias(c))
        elif c == "event_type":
            out.append(F.lit(quakeml_label).alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*out)


def export_recent_catalog(catalog: DataFrame, as_of, amount: int = 1, unit: str = "w") -> DataFrame:
    """Accepted seismic events over a calendar look-back ending at ``as_of``.

    Times print without a zone letter; a missing insertion time takes the event
    time; the magnitude type is the constant ``moment magnitude``; without a
    magnitude the source parameters are blank.
    """
    as_of_c = F.lit(as_of).cast("timestamp")
    lo = look_back(as_of_c, amount, unit)
    rows = catalog.where((F.col("status") == "accepted") & (F.col("event_type") == "seismic event")
                         & (F.col("time_utc") >= lo) & (F.col("time_utc") <= as_of_c))
    out = []
    for c in CATALOG_COLUMNS:
        if c == "inserted_at":
            out.append(iso_millis(F.coalesce(F.col(c), F.col("time_utc")), zulu=False).alias(c))
        elif c in ("time_utc", "modified_at"):
            out.append(iso_millis(F.col(c), zulu=False).alias(c))
        elif c == "magnitude_type":
            out.append(F.lit("moment magnitude").alias(c))
        elif c in SOURCE_PARAMETERS:
            out.append(F.when(F.col("magnitude").isNotNull(), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*out)


def write_single_csv(df: DataFrame, path: str, sep: str = ",") -> str:
    """Write ``df`` as one CSV file with a header into the folder ``path``."""
    df.coalesce(1).write.mode("overwrite").option("header", True).option("sep", sep) \
        .option("emptyValue", "").csv(path)
    return path


def content_fingerprint(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per group (or overall): row count and an order-free sum of whole-row hashes.

    Rows hash through their JSON text, so nulls in different columns stay
    distinct. Equal fingerprints mean equal multisets up to hash collisions.
    """
    cols = [c for c in df.columns]
    h = F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in cols])))
    h2 = F.hash(F.to_json(F.struct(*[F.col(c) for c in cols])))
    keyed = df.withColumn("_h", h.cast("decimal(38,0)")).withColumn("_h2", h2.cast("decimal(38,0)"))
    aggs = [F.count(F.lit(1)).alias("rows"), F.sum("_h").alias("h1"), F.sum("_h2").alias("h2")]
    return keyed.groupBy(*(by or [])).agg(*aggs)


def changed_partitions(new: DataFrame, old: DataFrame, by: list[str]) -> DataFrame:
    """Groups whose content differs between two versions, as multisets of rows.

    One row per group present in either version with both row counts and a
    ``changed`` flag. Only group fingerprints are shuffled, never rows.
    """
    n = content_fingerprint(new, by).withColumnRenamed("rows", "new_rows") \
        .withColumnRenamed("h1", "n1").withColumnRenamed("h2", "n2")
    o = content_fingerprint(old, by).withColumnRenamed("rows", "old_rows") \
        .withColumnRenamed("h1", "o1").withColumnRenamed("h2", "o2")
    j = o.join(n, by, "full_outer")
    changed = ~(F.coalesce(F.col("old_rows"), F.lit(0)) == F.coalesce(F.col("new_rows"), F.lit(0))) \
        | ~F.col("o1").eqNullSafe(F.col("n1")) | ~F.col("o2").eqNullSafe(F.col("n2"))
    return j.select(*by, F.coalesce(F.col("old_rows"), F.lit(0)).cast("bigint").alias("old_rows"),
                    F.coalesce(F.col("new_rows"), F.lit(0)).cast("bigint").alias("new_rows"),
                    changed.alias("changed"))


def write_if_changed(spark: SparkSession, df: DataFrame, path: str, writer) -> bool:
    """Rewrite ``path`` only when the content of ``df`` differs from what is there.

    Compares two one-row fingerprints; returns True when it wrote.
    """
    try:
        old = spark.read.option("header", True).csv(path)
        same_cols = old.columns == df.columns
    except Exception:
        old, same_cols = None, False
    if old is not None and same_cols:
        as_text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
        a = content_fingerprint(as_text).first()
        b = content_fingerprint(old).first()
        if tuple(a) == tuple(b):
            return False
    writer(df, path)
    return True


def upsert(target: DataFrame, updates: DataFrame, key: str | list[str],
           on_match: str = "replace") -> DataFrame:
    """Merge ``updates`` into ``target`` by key.

    ``replace``: matched keys take the update row; ``ignore``: matched keys
    keep the target row. New keys are added; columns missing on one side are
    null. Write the result with :func:`write_snapshot`.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if on_match not in ("replace", "ignore"):
        raise ValueError("on_match must be 'replace' or 'ignore'")
    if on_match == "replace":
        keep = target.join(updates.select(*keys), keys, "left_anti")
        return keep.unionByName(updates, allowMissingColumns=True)
    new = updates.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new, allowMissingColumns=True)


def write_snapshot(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot folder below ``root`` and mark it complete.

    The folder is named by a fresh id and never overwrites the snapshot being
    read; readers take the newest folder with a ``_SUCCESS`` marker, which
    Spark writes only after every task committed.
    """
    path = os.path.join(root, f"snapshot-{uuid.uuid4().hex}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_tables(tables: dict[str, DataFrame], root: str) -> str:
    """Write several tables as one new snapshot folder below ``root``, each as ``name.parquet``.

    The marker that makes the snapshot visible is written last, so readers see all of its tables or none.
    """
    path = os.path.join(root, f"snapshot-{uuid.uuid4().hex}")
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(os.path.join(path, f"{name}.parquet"))
    spark = next(iter(tables.values())).sparkSession
    marker = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker).close()
    return path


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete snapshot below ``root``, or None if there is none.

    Snapshots are looked up by their ``_SUCCESS`` markers through Hadoop, so ``root`` can be on any store Spark reads.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, "snapshot-*/_SUCCESS"))
    markers = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    newest = max(((m.getModificationTime(), m.getPath().getParent().toString()) for m in markers), default=None)
    return newest and newest[1]


def read_latest_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The table in the newest complete snapshot below ``root``, or None if there is none."""
    path = latest_snapshot(spark, root)
    return path and spark.read.parquet(path)


CATALOG_PAGE_FIELDS = T.StructType([
    T.StructField("event_id", T.StringType()), T.StructField("time_utc", T.TimestampType()),
    T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()), T.StructField("event_type", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("magnitude", T.DoubleType()),
])


def global_row_number(df: DataFrame, order_col: str, name: str = "_n") -> DataFrame:
    """Number rows from 0 in ``order_col`` order without pulling them into one task.

    Rows are range-partitioned and sorted; each partition's count gives its
    offset (a one-row-per-partition table), and the position inside the
    partition comes from ``monotonically_increasing_id``.
    """
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    sorted_df = df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col) \
        .withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    from pyspark.sql import Window
    counts = counts.withColumn("_off", F.coalesce(F.sum("_c").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = sorted_df.join(F.broadcast(counts.select("_pid", "_off")), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_idx")).cast("bigint")) \
        .drop("_pid", "_mid", "_idx", "_off")


def write_catalog_pages(catalog: DataFrame, path: str, page_size: int = 100,
                        base_url: str = "catalog?page=") -> str:
    """Write catalog rows as paged JSON responses ``{"results": [...], "next": url}``.

    Rows are numbered in id order (a distributed sort), grouped by page number
    and written one JSON document per page.
    """
    cols = [f.name for f in CATALOG_PAGE_FIELDS.fields]
    ranked = global_row_number(catalog.select(*cols), "event_id", "_n")
    ranked = ranked.withColumn("_page", F.floor(F.col("_n") / page_size).cast("bigint"))
    last = ranked.agg(F.max("_page")).first()[0]
    rec = F.struct(F.col("event_id"), F.concat(F.date_format("time_utc", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
                                               F.lit("Z")).alias("time_utc"),
                   "x", "y", "z", "event_type", "status", "magnitude")
    pages = ranked.groupBy("_page").agg(
        F.array_sort(F.collect_list(F.struct(F.col("event_id").alias("k"), rec.alias("r"))))
        .alias("_rows"))
    nxt = F.when(F.col("_page") < F.lit(last if last is not None else -1),
                 F.concat(F.lit(base_url), (F.col("_page") + 1).cast("string")))
    doc = F.to_json(F.struct(F.transform("_rows", lambda e: e["r"]).alias("results"),
                             nxt.alias("next")), {"ignoreNullFields": "true"})
    pages.select(doc.alias("value")).write.mode("overwrite").text(path)
    return path


def read_catalog_pages(spark: SparkSession, path: str,
                       schema: T.StructType = CATALOG_PAGE_FIELDS) -> DataFrame:
    """Flatten paged JSON responses into one row per ``results`` element.

    The schema is given, so missing fields become null and ISO times parse as
    timestamps; the ``next`` links are not followed since every page is read.
    """
    page = T.StructType([T.StructField("results", T.ArrayType(schema)),
                         T.StructField("next", T.StringType())])
    raw = spark.read.schema(page).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX") \
        .json(path)
    return raw.select(F.inline("results"))

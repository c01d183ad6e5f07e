"""Relational extracts: a look-back predicate and a column list over a table source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, url: str, table: str, since=None, time_column: str = "time",
               columns: list[str] | None = None, partition_column: str | None = None,
               num_partitions: int = 8, lower=None, upper=None,
               properties: dict | None = None) -> DataFrame:
    """Read ``table`` with ``time_column >= since`` and only ``columns``.

    A ``jdbc:`` URL reads through Spark's JDBC source, split into
    ``num_partitions`` range queries on ``partition_column`` when bounds are
    given, so each executor pulls its own slice and the predicate and column
    list are pushed into the database. Any other URL is read as Parquet,
    where the same predicate and projection reach the file scan.
    """
    if url.startswith("jdbc:"):
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
        for key, value in (properties or {}).items():
            reader = reader.option(key, value)
        if partition_column and lower is not None and upper is not None:
            reader = reader.option("partitionColumn", partition_column) \
                .option("lowerBound", str(lower)).option("upperBound", str(upper)) \
                .option("numPartitions", str(num_partitions))
        df = reader.load()
    else:
        df = spark.read.parquet(url)
    if since is not None:
        df = df.where(F.col(time_column) >= F.lit(since).cast("timestamp"))
    if columns:
        df = df.select(*columns)
    return df

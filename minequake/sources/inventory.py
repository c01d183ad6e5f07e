"""Sensor inventory: one row per sensor and real channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_inventory(sensors: DataFrame) -> DataFrame:
    """Clean sensor dimension.

    Empty trailing channel structs (uniaxial sensors) are dropped; the type is
    lower case and trimmed; ``n_channels`` counts the real channels and
    ``channel_index`` numbers them from 1 in stored order.
    """
    real = F.filter("channels", lambda c: c["code"].isNotNull())
    s = sensors.withColumn("_real", real)
    ex = s.select("sensor", F.trim(F.lower("type")).alias("type"), "motion", "x", "y", "z",
                  F.size("_real").cast("int").alias("n_channels"), "gain", "sensitivity",
                  F.posexplode("_real").alias("_i", "_c"))
    return ex.select("sensor", "type", "motion", "x", "y", "z", "n_channels",
                     (F.col("_i") + 1).cast("int").alias("channel_index"),
                     F.col("_c.code").alias("channel"), F.col("_c.cx").alias("cx"), F.col("_c.cy").alias("cy"),
                     F.col("_c.cz").alias("cz"), "gain", "sensitivity")

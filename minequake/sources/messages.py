"""Keyed, time-stamped messages between stages, and compact sample text.

Any Spark stream or table with ``key``, ``value`` and ``timestamp`` columns
(Kafka, files, a Delta table) can carry records or event bundles between jobs:
``to_messages`` turns rows into JSON values under a key, ``from_messages``
parses them back with a known schema. ``pack_samples`` stores a sample array as
base64 text of big-endian float32 values, a quarter of the size of the decimal
text, for exports read by other tools.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from minequake.functions.udf import lazy_pandas_udf


def to_messages(df: DataFrame, key_cols: list[str], time_col: str) -> DataFrame:
    """One message per row: ``key`` joins the key columns with ``|``, ``value`` is
    the whole row as JSON and ``timestamp`` the row's time."""
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols])
    return df.select(key.alias("key"), F.to_json(F.struct(*df.columns)).alias("value"),
                     F.col(time_col).alias("timestamp"))


def from_messages(messages: DataFrame, schema: StructType | str) -> DataFrame:
    """Rows back from message values; a value that does not parse gives nulls."""
    return messages.select(F.from_json(F.col("value").cast("string"), schema).alias("_m")).select("_m.*")


def read_messages(messages: DataFrame, schema: StructType | str) -> tuple[DataFrame, DataFrame]:
    """The messages whose value parses with ``schema``, with its fields as columns, and those that do not parse."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    value = F.from_json(F.col("value").cast("string"), StructType([*fields.fields, StructField("_damaged", StringType())]),
                        {"columnNameOfCorruptRecord": "_damaged"})
    parsed = messages.withColumn("_m", value)
    good = F.coalesce(F.col("_m._damaged").isNull() & F.col("value").isNotNull(), F.lit(False))
    return (parsed.where(good).select(*messages.columns, *(F.col(f"_m.{f.name}").alias(f.name) for f in fields)),
            parsed.where(~good).drop("_m"))


def packed_text(samples: np.ndarray | None) -> str | None:
    """Base64 text of one array of samples as big-endian float32."""
    return None if samples is None else base64.b64encode(np.asarray(samples, dtype=">f4").tobytes()).decode()


@lazy_pandas_udf("string")
def _pack(samples: pd.Series) -> pd.Series:
    return samples.map(packed_text)


@lazy_pandas_udf("array<double>", once=True)
def _unpack(text: pd.Series) -> pd.Series:
    def one(t):
        try:
            return np.frombuffer(base64.b64decode(t, validate=True), dtype=">f4").astype(float)
        except (TypeError, ValueError):
            return None

    return pd.Series([one(t) for t in text])


def pack_samples(samples: Column) -> Column:
    """Base64 text of the samples as big-endian float32."""
    return _pack(samples)


def unpack_samples(text: Column) -> Column:
    """Samples (as doubles) from :func:`pack_samples` text; null for text that holds none."""
    return _unpack(text)

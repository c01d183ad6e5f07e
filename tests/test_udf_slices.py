"""UDFs get large batches in slices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from minequake.functions import udf
from minequake.tables import load


@udf.lazy_pandas_udf("array<double>")
def _values_at_once(samples: pd.Series) -> pd.Series:
    return pd.Series([np.array([sum(map(len, samples))], dtype=float)] * len(samples))


def test_udfs_get_batches_in_slices(spark):
    rows = spark.range(0, 400, 1, 1).select("id", F.array_repeat(F.lit(1.0), 10_000).alias("samples"))
    got = rows.select("id", _values_at_once(F.col("samples")).alias("n")).orderBy("id").collect()
    assert [r["id"] for r in got] == list(range(400))
    assert max(r["n"][0] for r in got) <= udf.SLICE_VALUES + 10_000


@udf.lazy_pandas_udf("long")
def _rows_at_once(samples: pd.Series) -> pd.Series:
    return pd.Series([len(samples)] * len(samples))


def test_python_workers_get_small_batches(spark):
    rows = spark.range(0, 400, 1, 1).select(F.array_repeat(F.lit(1.0), 10_000).alias("samples"))
    most = rows.select(_rows_at_once(F.col("samples")).alias("n")).agg(F.max("n")).first()[0]
    assert most * 80_000 <= udf.BATCH_BYTES + 80_000


def test_a_session_keeps_its_own_batch_size(spark):
    own = spark.newSession()
    own.conf.set(udf.BATCH_SIZE_KEY, "1048576")
    udf.bound_batches(own)
    assert own.conf.get(udf.BATCH_SIZE_KEY) == "1048576"


def test_batches_are_small_in_the_session_that_loads_the_table(spark, tmp_path):
    rows = spark.range(0, 400, 1, 1).select(F.array_repeat(F.lit(1.0), 10_000).alias("samples"))
    rows.write.parquet(str(tmp_path / "event_traces.parquet"))
    traces = load(spark.newSession(), str(tmp_path), "event_traces")
    most = traces.select(_rows_at_once(F.col("samples")).alias("n")).agg(F.max("n")).first()[0]
    assert most * 80_000 <= udf.BATCH_BYTES + 80_000

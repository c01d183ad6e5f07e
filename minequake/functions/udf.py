"""Pandas UDFs created on first use.

Creating a Pandas UDF needs an active session. Declaring them lazily keeps
the modules importable inside Python workers, which import operator modules to
run grouped-map functions.

Spark fills batches up to a size in bytes, 64 MB unless set, and a worker holds
up to two of them with what is made from them. Rows of samples are long, so
loading them sets ``BATCH_BYTES`` for a session without a size of its own.
So does applying a UDF, but columns know no session: it sets the active one.
A UDF gets each batch in slices of about ``SLICE_VALUES`` values and returns
each slice's results before it takes the next. A worker's memory thus follows
neither the table nor its partitions.

Arrow turns NaN inside a returned list into null. Sample arrays use NaN for
lost samples and never hold nulls, so UDFs returning ``array<double>`` get
their NaN back by mapping null elements to NaN in the JVM.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import Tuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
"""Size of the batches that Python workers get, save for a single longer row."""

SLICE_VALUES = 1 << 20
"""Samples (or characters) of the first column that a UDF gets at once, save for the last row's."""


def restore_nan(arr: Column) -> Column:
    """Null elements of a double array become NaN."""
    return F.transform(arr, lambda v: F.coalesce(v, F.lit(float("nan"))))


def bound_batches(spark: SparkSession) -> None:
    """Let Python workers get batches of ``BATCH_BYTES``, unless the session has a size already."""
    if spark.conf.get(BATCH_SIZE_KEY, None) is None:
        spark.conf.set(BATCH_SIZE_KEY, str(BATCH_BYTES))


def slices(column: pd.Series) -> list[slice]:
    """Consecutive rows of ``column`` that hold about ``SLICE_VALUES`` values together."""
    sizes = np.array([len(v) if hasattr(v, "__len__") else 1 for v in column], dtype=np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_VALUES)) + 1
    return [slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(column)])]


def lazy_pandas_udf(return_type, once: bool = False):
    """Decorator like ``pandas_udf(return_type)`` for functions of each row alone, which builds the UDF at first call.

    With ``once`` Spark computes a column that is both filtered on and returned
    a single time, instead of by one Python worker for each use."""

    def wrap(fn):
        @functools.lru_cache(maxsize=None)
        def build():
            from pyspark.sql.functions import pandas_udf

            def run(batches: Iterator[Tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
                for columns in batches:
                    columns = columns if isinstance(columns, tuple) else (columns,)
                    for rows in slices(columns[0]):
                        yield fn(*(c.iloc[rows].reset_index(drop=True) for c in columns))

            built = pandas_udf(run, return_type)
            return built.asNondeterministic() if once else built

        @functools.wraps(fn)
        def call(*cols):
            bound_batches(SparkSession.active())
            out = build()(*cols)
            return restore_nan(out) if return_type == "array<double>" else out

        call.func = fn
        return call

    return wrap

"""Running user stages over trace tables.

``run_stages`` applies functions from DataFrame to DataFrame in order with
``DataFrame.transform``, removing blacklisted sensors before each stage so no
stage sees them. ``apply_per_key`` runs a user function on each key's rows
(one sensor, one event) with ``applyInPandas``; a key whose function raises
yields one row carrying the error text instead of stopping the job.
"""

from __future__ import annotations

import traceback
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_stages(df: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]], blacklist=()) -> DataFrame:
    """``df`` passed through each stage; rows of listed sensors are removed before
    every stage (a stage may bring them back from another table)."""
    blacklist = list(blacklist)
    for stage in stages:
        if blacklist and "sensor" in df.columns:
            df = df.where(~F.col("sensor").isin(*blacklist))
        df = df.transform(stage)
    return df


def apply_per_key(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: str) -> DataFrame:
    """``fn`` on each key's rows; the output gets an ``error`` column that is null
    for keys that succeeded and holds the exception for those that failed (their
    other columns are null except the keys)."""
    key_types = {f.name: f.dataType.simpleString() for f in df.schema.fields if f.name in keys}
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    full = schema + ", error string"
    extra_keys = [k for k in keys if k not in cols]
    if extra_keys:
        full = ", ".join(f"{k} {key_types[k]}" for k in extra_keys) + ", " + full

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key_vals = {k: pdf[k].iloc[0] for k in keys}
        try:
            out = fn(pdf)
            out = out.assign(**{k: v for k, v in key_vals.items() if k not in out.columns})
            out["error"] = None
        except Exception as exc:
            out = pd.DataFrame([{**key_vals, "error": "".join(traceback.format_exception_only(exc)).strip()}])
        return out.reindex(columns=[c.strip().split(" ")[0] for c in full.split(",")])

    return df.groupBy(*keys).applyInPandas(run, full)

"""Detection jobs over the trigger log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minequake.operators import triggers as tg
from minequake.tables import load


def _trig(spark, root):
    return load(spark, root, "sensor_triggers")


def count_coincident_triggers(spark: SparkSession, root: str, window: float = 1.0) -> DataFrame:
    """Distinct sensors triggering in the window after each trigger."""
    return tg.count_coincident(tg.unique_onsets(_trig(spark, root)), window)


def associate_triggers(spark: SparkSession, root: str, min_sensors: int = 10, window: float = 1.0,
                       before: float = 0.5, after: float = 1.5) -> DataFrame:
    """Greedy network detections from the trigger log."""
    return tg.associate(tg.unique_onsets(_trig(spark, root)), min_sensors, window, before, after)


def coincidence_triggers(spark: SparkSession, root: str, min_count: int = 5, max_length: float = 3.0) -> DataFrame:
    """Detections from chains of overlapping trigger intervals."""
    return tg.coincidence_triggers(_trig(spark, root), min_count, max_length)


def sensor_trigger_rates(spark: SparkSession, root: str, factor: float = 5.0) -> DataFrame:
    """Hourly trigger counts per sensor and band with chatter flags."""
    return tg.trigger_rates(_trig(spark, root), factor)

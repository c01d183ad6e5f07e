"""Travel times from supplied grids, one per sensor and phase.

A model row carries its grids as arrays of node times. They stay arrays: a lookup
reads the eight nodes around a place by their index, in the same step that joins
the arrival to its grid, so no table of nodes is built or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_NODES = 10_000_000


def supplied_grids(models: DataFrame) -> DataFrame:
    """The grids of the newest model that has any: ``sensor``, ``phase`` and ``grid``.

    Grids with a missing field do not count; of several for a sensor and phase the first one does.
    """
    newest = models.where(F.size("grids") > 0).orderBy(F.desc_nulls_last("valid_from"), F.desc("model_id")).limit(1)
    grids = newest.select(F.posexplode("grids").alias("position", "grid"))
    fields = grids.schema["grid"].dataType.fieldNames()
    whole = grids.where(" and ".join(f"grid.{name} is not null" for name in fields))
    return whole.groupBy("grid.sensor", "grid.phase").agg(F.min_by("grid", "position").alias("grid"))


def grid_time(grid: Column, x: Column, y: Column, z: Column) -> Column:
    """Trilinear interpolation at a place; null outside the grid's box, whose faces belong to it."""
    at, inside = [], F.lit(True)
    for place, axis in ((x, "x"), (y, "y"), (z, "z")):
        f = (place - grid[f"{axis}0"]) / grid["spacing"]
        last = grid[f"n{axis}"] - 1
        inside = inside & (f >= 0) & (f <= last)
        node = F.greatest(F.least(F.floor(f), last - 1), F.lit(0))
        at.append(((node, 1 - (f - node)), (F.least(node + 1, last), f - node)))
    time = F.lit(0.0)
    for ix, wx in at[0]:
        for iy, wy in at[1]:
            for iz, wz in at[2]:
                value = F.get(grid["times"], ((ix * grid["ny"] + iy) * grid["nz"] + iz).cast("int"))
                # A node without weight may lie where no time is known.
                weight = wx * wy * wz
                time = time + F.when(weight == 0, 0.0).otherwise(weight * value)
    return F.when(inside, time)


def with_grid_time(arrivals: DataFrame, grids: DataFrame) -> DataFrame:
    """The ``arrivals`` (``sensor``, ``phase`` and a place ``x, y, z``) inside a grid of theirs, with ``travel_time``."""
    nodes = grids.agg(F.sum(F.size("grid.times").cast("long"))).first()[0] or 0
    known = F.broadcast(grids) if nodes <= MAX_BROADCAST_NODES else grids
    found = arrivals.join(known, ["sensor", "phase"]).withColumn("travel_time", grid_time(*map(F.col, ("grid", "x", "y", "z"))))
    return found.drop("grid").where("travel_time is not null")


def station_corrections(arrivals: DataFrame) -> DataFrame:
    """Median and spread, per sensor and phase, of how late picks come against their event's other picks.

    ``arrivals`` has ``event_id, sensor, phase, pick_time, travel_time``. An event's origin time is the mean of pick time
    minus travel time, which takes two arrivals at least; its residuals are what is left of each arrival.
    """
    event = Window.partitionBy("event_id")
    picked = F.unix_micros("pick_time")
    late = arrivals.where("pick_time is not null").withColumn("late", (picked - F.min(picked).over(event)) / 1e6 - F.col("travel_time"))
    late = late.withColumn("residual", F.col("late") - F.avg("late").over(event))
    residuals = late.withColumn("arrivals", F.count("*").over(event)).where("arrivals > 1")
    return residuals.groupBy("sensor", "phase").agg(F.count("*").alias("n_arrivals"), F.median("residual").alias("correction"),
                                                    F.stddev_pop("residual").alias("spread"))

"""Straight-ray geometry between events, grid nodes and sensors.

Travel times here are analytic (distance over speed), so per-event searches
compute them in NumPy from the grid specification instead of joining a
materialized node table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minequake.functions.geometry import azimuth, distance3d, takeoff

VP = 5800.0
VS = 3400.0
MAX_BROADCAST_SENSORS = 100_000
"""Sensor inventories are small fixed tables; beyond this many rows they are
joined with a shuffle instead of being broadcast."""


@dataclass(frozen=True)
class Grid:
    """A regular 3-D grid: origin, spacing in metres and node counts."""

    x0: float = 1000.0
    y0: float = 2000.0
    z0: float = -1000.0
    spacing: float = 50.0
    nx: int = 33
    ny: int = 27
    nz: int = 18

    @property
    def n_nodes(self) -> int:
        return self.nx * self.ny * self.nz

    def coords(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        ix, iy, iz = np.meshgrid(np.arange(self.nx), np.arange(self.ny), np.arange(self.nz), indexing="ij")
        ix, iy, iz = ix.ravel(), iy.ravel(), iz.ravel()
        return (ix, iy, iz, self.x0 + ix * self.spacing, self.y0 + iy * self.spacing,
                self.z0 + iz * self.spacing)


def speed(phase) -> F.Column:
    return F.when(phase == "P", F.lit(VP)).when(phase == "S", F.lit(VS))


def checked_broadcast(df: DataFrame, limit: int = MAX_BROADCAST_SENSORS) -> DataFrame:
    """Broadcast a dimension after checking its row count against a fixed bound;
    above the bound the plain frame is returned and Spark plans a shuffle join."""
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def travel_time_table(spark, sensors: DataFrame, grid: Grid = Grid(), vp: float = VP,
                      vs: float = VS) -> DataFrame:
    """Travel time, azimuth and take-off angle per grid node, sensor and phase.

    Rows are generated by ``spark.range`` over (node, sensor) pairs and joined
    to the sensors on an index, so the table is built in parallel and only the
    small inventory is broadcast.
    """
    s = sensors.select("sensor", "x", "y", "z").distinct()
    n_s = s.count()
    if n_s == 0:
        return spark.createDataFrame([], "sensor string, phase string, ix int, iy int, iz int, "
                                         "travel_time double, azimuth double, takeoff_angle double")
    from pyspark.sql import Window
    s = s.withColumn("_si", F.row_number().over(Window.orderBy("sensor")) - 1)
    ids = spark.range(grid.n_nodes * n_s)
    node = F.floor(F.col("id") / n_s)
    ids = ids.select((F.col("id") % n_s).alias("_si"), node.alias("_node"))
    ids = ids.select("_si", (F.floor(F.col("_node") / (grid.ny * grid.nz))).cast("int").alias("ix"),
                     (F.floor(F.col("_node") / grid.nz) % grid.ny).cast("int").alias("iy"),
                     (F.col("_node") % grid.nz).cast("int").alias("iz"))
    j = ids.join(checked_broadcast(s), "_si")
    nx_ = F.lit(grid.x0) + F.col("ix") * grid.spacing
    ny_ = F.lit(grid.y0) + F.col("iy") * grid.spacing
    nz_ = F.lit(grid.z0) + F.col("iz") * grid.spacing
    d = distance3d(F.col("x"), F.col("y"), F.col("z"), nx_, ny_, nz_)
    j = j.withColumn("_d", d).withColumn("_az", F.when(F.col("_d") > 0, azimuth(F.col("x") - nx_, F.col("y") - ny_))) \
        .withColumn("_to", takeoff(F.col("z") - nz_, F.col("_d")))
    phases = F.explode(F.array(F.struct(F.lit("P").alias("phase"), F.lit(vp).alias("v")),
                               F.struct(F.lit("S").alias("phase"), F.lit(vs).alias("v"))))
    j = j.withColumn("_ph", phases)
    return j.select("sensor", F.col("_ph.phase").alias("phase"), "ix", "iy", "iz",
                    (F.col("_d") / F.col("_ph.v")).alias("travel_time"), F.col("_az").alias("azimuth"),
                    F.col("_to").alias("takeoff_angle"))


def sample_grid(points: DataFrame, grid_values: DataFrame, grid: Grid = Grid(), value: str = "travel_time") -> DataFrame:
    """Trilinear interpolation of a node value at each point inside the grid box.

    Each point becomes its 8 surrounding nodes (a point on a face uses that
    face), joined to the node values by (ix, iy, iz) and summed with weights.
    """
    g = grid
    fx = (F.col("x") - g.x0) / g.spacing
    fy = (F.col("y") - g.y0) / g.spacing
    fz = (F.col("z") - g.z0) / g.spacing
    inside = (fx >= 0) & (fx <= g.nx - 1) & (fy >= 0) & (fy <= g.ny - 1) & (fz >= 0) & (fz <= g.nz - 1)
    p = points.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull() & inside)
    p = p.withColumn("_fx", fx).withColumn("_fy", fy).withColumn("_fz", fz)
    for a, n in (("x", g.nx), ("y", g.ny), ("z", g.nz)):
        p = p.withColumn(f"_i{a}", F.least(F.floor(F.col(f"_f{a}")), F.lit(n - 2)).cast("int")) \
            .withColumn(f"_w{a}", F.col(f"_f{a}") - F.col(f"_i{a}"))
    corners = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                                  for dx in (0, 1) for dy in (0, 1) for dz in (0, 1)]))
    p = p.withColumn("_c", corners)
    p = p.withColumn("ix", F.col("_ix") + F.col("_c.dx")).withColumn("iy", F.col("_iy") + F.col("_c.dy")) \
        .withColumn("iz", F.col("_iz") + F.col("_c.dz"))

    def weight(a):
        return F.when(F.col(f"_c.d{a}") == 1, F.col(f"_w{a}")).otherwise(1 - F.col(f"_w{a}"))

    p = p.withColumn("_w", weight("x") * weight("y") * weight("z"))
    j = p.join(grid_values.select("ix", "iy", "iz", F.col(value).alias("_v")), ["ix", "iy", "iz"])
    keys = [c for c in points.columns]
    return j.groupBy(*keys).agg(F.sum(F.col("_w") * F.col("_v")).alias(value))


def grid_search_picks(picks: DataFrame, grid: Grid = Grid(), vp: float = VP, vs: float = VS,
                      min_picks: int = 4) -> DataFrame:
    """Per event, the node minimizing the population variance of pick time minus
    travel time (ties: smallest ix, iy, iz); origin time is the mean.

    ``picks`` has ``event_id, phase, pick_us`` (epoch microseconds) and the
    sensor's ``sx, sy, sz``. Each event's picks form one small group.

    Every third node along each axis is tried first. From one node to another, the standard deviation changes by at most
    their distance times the picks' root mean square slowness, so only nodes next to a good one can be the best.
    """
    ix, iy, iz, gx, gy, gz = grid.coords()
    shape = np.array([grid.nx, grid.ny, grid.nz])[:, None]
    middles = np.stack(np.meshgrid(*(np.minimum(np.arange(1, n + 1, 3), n - 1) for n in shape.ravel()), indexing="ij")).reshape(3, -1)
    steps = np.indices((3, 3, 3)).reshape(3, -1) - 1

    def flat(nodes: np.ndarray) -> np.ndarray:
        return (nodes[0] * grid.ny + nodes[1]) * grid.nz + nodes[2]

    kinds = {"event_id": pa.string(), **dict.fromkeys(("ix", "iy", "iz"), pa.int32()), **dict.fromkeys("xyz", pa.float64()),
             "origin_us": pa.int64(), "rms": pa.float64()}

    def search(event: pa.Table) -> pa.Table:
        if len(event) < min_picks:
            return pa.schema(kinds).empty_table()
        pick_us, phase, sx, sy, sz = (event[c].to_numpy()[:, None] for c in ("pick_us", "phase", "sx", "sy", "sz"))
        ref = int(pick_us.min())
        p = (pick_us - ref) / 1e6
        v = np.where(phase == "P", vp, vs)

        def residuals(n):
            return p - np.sqrt((gx[n] - sx) ** 2 + (gy[n] - sy) ** 2 + (gz[n] - sz) ** 2) / v

        spread = residuals(flat(middles)).std(axis=0)
        most = spread.min() + math.sqrt(3 * (1 / v ** 2).mean()) * grid.spacing
        # The margin covers rounding, and nodes in order give the smallest one of a tie.
        nodes = (middles[:, ~(spread > most * (1 + 1e-9)), None] + steps[:, None]).reshape(3, -1)
        nodes = np.unique(flat(nodes[:, ((nodes >= 0) & (nodes < shape)).all(axis=0)]))
        r = residuals(nodes)
        mean = r.mean(axis=0)
        var = ((r - mean) ** 2).mean(axis=0)
        best = int(np.argmin(var))
        k = nodes[best]
        found = (event["event_id"][0].as_py(), ix[k], iy[k], iz[k], gx[k], gy[k], gz[k], ref + int(np.floor(mean[best] * 1e6 + 0.5)),
                 math.sqrt(max(var[best], 0.0)))
        return pa.table([[value] for value in found], schema=pa.schema(kinds))

    schema = "event_id string, ix int, iy int, iz int, x double, y double, z double, origin_us long, rms double"
    out = picks.select("event_id", "phase", "pick_us", "sx", "sy", "sz").groupBy("event_id").applyInArrow(search, schema)
    return out.select("event_id", "ix", "iy", "iz", "x", "y", "z",
                      F.timestamp_micros("origin_us").alias("origin_time"), "rms")

"""Location by stacking waveform envelopes (source scanning).

For every grid node, each sensor's envelope is shifted back by the node's
straight-ray travel time to the sensor and the shifted envelopes are summed; the
node and origin time with the largest sum win, and that sum over the number of
sensors is the normalized power (1 when every sensor peaks exactly on the
predicted arrival).

One event's traces form one group (bounded by the sensor inventory); the
search runs in NumPy on decimated envelopes, first over every second node of
the grid and then over the full-resolution neighbourhood of the coarse best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minequake.operators.grid import VP, Grid, checked_broadcast

NODES_AT_ONCE = 64
"""Grid nodes whose stacks are held together."""

LOCATION_SCHEMA = ("event_id string, x double, y double, z double, origin_time timestamp, power double, "
                   "n_sensors int")


def sensor_envelopes(pdf: pd.DataFrame, decimate_hz: float, characteristic: str = "envelope"):
    """Per sensor: a peak-normalized characteristic function at about
    ``decimate_hz``, its start in microseconds and its position.

    ``envelope`` is the block maximum of the channels' magnitude; ``onset`` is
    the rise of that envelope (its positive first difference), which peaks
    at arrivals rather than at the largest amplitude."""
    out = []
    for sensor, g in pdf.groupby("sensor", sort=True):
        g = g.sort_values("channel", kind="mergesort")
        n0 = len(g["samples"].iloc[0]) if g["samples"].iloc[0] is not None else 0
        if n0 == 0:
            continue
        chans = [np.asarray(s, dtype=float) for s in g["samples"] if s is not None and len(s) == n0]
        x = np.nan_to_num(np.vstack(chans), nan=0.0)
        x = x - x.mean(axis=1, keepdims=True)
        mag = np.sqrt((x * x).sum(axis=0))
        rate = float(g["sample_rate"].iloc[0])
        block = max(1, int(round(rate / decimate_hz)))
        m = len(mag) // block
        if m == 0:
            continue
        env = mag[:m * block].reshape(m, block).max(axis=1)
        if characteristic == "onset":
            env = np.maximum(np.diff(env, prepend=env[0]), 0.0)
        peak = env.max()
        if not peak > 0:
            continue
        out.append((sensor, env / peak, pd.Timestamp(g["start_time"].iloc[0]).value // 1000,
                    block / rate, float(g["sx"].iloc[0]), float(g["sy"].iloc[0]), float(g["sz"].iloc[0])))
    return out


def widen(env: np.ndarray, half: int) -> np.ndarray:
    """Running maximum over ``2 * half + 1`` samples."""
    if half <= 0:
        return env
    padded = np.concatenate([np.zeros(half), env, np.zeros(half)])
    return np.lib.stride_tricks.sliding_window_view(padded, 2 * half + 1).max(axis=1)


def stack_search(envs, nodes: np.ndarray, v: float, fd: float, half: int = 0):
    """Best (node index, origin offset in samples from the earliest start, power).

    ``envs``: list of (env, start_us, dt, x, y, z); ``nodes``: (N, 3) coordinates;
    ``fd``: the common decimated rate; ``half``: envelopes are widened by this
    many samples, the travel-time uncertainty of a coarse grid."""
    envs = [(widen(e[0], half),) + tuple(e[1:]) for e in envs]
    t0 = min(e[1] for e in envs)
    offs = np.array([int(round((e[1] - t0) * 1e-6 * fd)) for e in envs])
    pos = np.array([[e[3], e[4], e[5]] for e in envs])
    dist = np.sqrt(((nodes[:, None, :] - pos[None, :, :]) ** 2).sum(axis=2))
    k = np.rint(dist / v * fd).astype(np.int64)
    T = max(len(e[0]) + o for e, o in zip(envs, offs))
    kmax = int(k.max())
    origins = np.arange(-kmax, T)
    # A shifted envelope is a window of the envelope with zeros around it, so each node copies adjacent values.
    windows, lead = [], kmax + int(offs.max())
    for env, *_rest in envs:
        padded = np.zeros(lead + kmax + T)
        padded[lead:lead + len(env)] = env
        windows.append(np.lib.stride_tricks.sliding_window_view(padded, len(origins)))
    first = k + (lead - kmax - offs)[None, :]
    best = -np.inf, 0, 0
    for a in range(0, len(nodes), NODES_AT_ONCE):
        stack = np.zeros((len(first[a:a + NODES_AT_ONCE]), len(origins)))
        for row, starts in zip(stack, first[a:a + NODES_AT_ONCE]):
            for w, start in zip(windows, starts):
                row += w[start]
        n, o = divmod(int(np.argmax(stack)), len(origins))
        if stack[n, o] > best[0]:
            best = float(stack[n, o]), a + n, int(origins[o])
    power, n, origin = best
    return n, origin, power / len(envs), t0


def _grid_nodes(grid: Grid, step: int, around=None, radius: int = 2) -> np.ndarray:
    ix, iy, iz = (np.arange(0, c, step) for c in (grid.nx, grid.ny, grid.nz))
    if around is not None:
        cx, cy, cz = around
        ix = np.arange(max(0, cx - radius), min(grid.nx, cx + radius + 1))
        iy = np.arange(max(0, cy - radius), min(grid.ny, cy + radius + 1))
        iz = np.arange(max(0, cz - radius), min(grid.nz, cz + radius + 1))
    gx, gy, gz = np.meshgrid(ix, iy, iz, indexing="ij")
    idx = np.stack([gx.ravel(), gy.ravel(), gz.ravel()], axis=1)
    xyz = np.stack([grid.x0 + idx[:, 0] * grid.spacing, grid.y0 + idx[:, 1] * grid.spacing,
                    grid.z0 + idx[:, 2] * grid.spacing], axis=1)
    return idx, xyz


def locate_group(pdf: pd.DataFrame, keys: list, grid: Grid, v: float, decimate_hz: float,
                 min_sensors: int, characteristic: str = "envelope") -> pd.DataFrame:
    envs = sensor_envelopes(pdf, decimate_hz, characteristic)
    cols = keys + ["x", "y", "z", "origin_time", "power", "n_sensors"]
    if len(envs) < min_sensors:
        return pd.DataFrame(columns=cols)
    fd = 1.0 / np.median([e[3] for e in envs])
    envs = [(e[1], e[2], e[3], e[4], e[5], e[6]) for e in envs]
    idx, xyz = _grid_nodes(grid, 2)
    half = int(np.ceil(grid.spacing * np.sqrt(3.0) / v * fd))
    n, _, _, _ = stack_search(envs, xyz, v, fd, half)
    idx, xyz = _grid_nodes(grid, 1, tuple(int(i) for i in idx[n]))
    n, o, power, t0 = stack_search(envs, xyz, v, fd)
    row = {k: pdf[k].iloc[0] for k in keys}
    row.update({"x": float(xyz[n, 0]), "y": float(xyz[n, 1]), "z": float(xyz[n, 2]),
                "origin_time": pd.Timestamp(t0 + int(round(o * 1e6 / fd)), unit="us"), "power": power,
                "n_sensors": len(envs)})
    return pd.DataFrame([row], columns=cols)


def locate_by_stacking(traces: DataFrame, sensors: DataFrame, keys=("event_id",), grid: Grid = Grid(),
                       v: float = VP, decimate_hz: float = 500.0, min_sensors: int = 3,
                       characteristic: str = "envelope") -> DataFrame:
    """Node, origin time and normalized power per group of ``keys``.

    ``traces``: keys, sensor, channel, start_time, sample_rate, samples. Sensor
    positions come from the inventory by a broadcast join (a fixed, small table)."""
    keys = list(keys)
    s = sensors.select("sensor", F.col("x").alias("sx"), F.col("y").alias("sy"), F.col("z").alias("sz"))
    t = traces.select(*keys, "sensor", "channel", "start_time", "sample_rate", "samples") \
        .join(checked_broadcast(s), "sensor")
    key_schema = ", ".join(f"{k} {traces.schema[k].dataType.simpleString()}" for k in keys)
    schema = key_schema + ", " + LOCATION_SCHEMA.split(", ", 1)[1]
    return t.groupBy(*keys).applyInPandas(
        lambda pdf: locate_group(pdf, keys, grid, v, decimate_hz, min_sensors, characteristic), schema)

"""Horizontal orientation of triaxial sensors from P-wave particle motion.

A sensor's Z axis is known from the inventory; its X axis is searched among
candidates on a grid, each made normal to Z and normalized, with Y = Z x X. For
a P arrival the ground moves along the ray, so the right axes put the most of
the signal's variance on the ray direction. With ``C`` the 3 x 3 covariance of
the X, Y, Z channels over a short window after the pick and ``u`` the ray in
sensor coordinates, the variance along the ray is ``u' C u`` and the score
``u' C u / (trace C - u' C u)`` (P over SV plus SH energy).

Work is staged so no group grows with the data: one (event, sensor) group of
three channels gives six covariance numbers per pick; picks are scored against
every candidate in groups of one sensor and one day; the per-day score sums are
then added up by an ordinary aggregation over (sensor, candidate).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minequake.operators.grid import checked_broadcast
from minequake.operators.response import butter_sos, sosfilt_batch

COV_SCHEMA = ("event_id string, sensor string, day date, c_xx double, c_xy double, c_xz double, "
              "c_yy double, c_yz double, c_zz double, rx double, ry double, rz double, "
              "zx double, zy double, zz double")


def candidate_axes(z: np.ndarray, n_grid: int = 100):
    """Candidate X axes normal to ``z`` from an ``n_grid`` x ``n_grid`` grid on
    [-1, 1] (the component along the largest entry of ``z`` is solved for), and
    the matching Y = Z x X. Returns (X, Y), each (N, 3); degenerate candidates
    are dropped."""
    z = np.asarray(z, dtype=float)
    z = z / np.linalg.norm(z)
    k = int(np.argmax(np.abs(z)))
    i, j = [a for a in range(3) if a != k]
    g = np.linspace(-1.0, 1.0, n_grid)
    a, b = np.meshgrid(g, g, indexing="ij")
    x = np.zeros((a.size, 3))
    x[:, i], x[:, j] = a.ravel(), b.ravel()
    x[:, k] = -(x[:, i] * z[i] + x[:, j] * z[j]) / z[k]
    norm = np.linalg.norm(x, axis=1)
    ok = norm > 1e-9
    x = x[ok] / norm[ok, None]
    return x, np.cross(z[None, :], x)


def pick_covariance(pdf: pd.DataFrame, window_s: float, low: float, high: float) -> pd.DataFrame:
    """Six covariance numbers of the X, Y, Z channels over ``window_s`` after the
    P pick, after a linear detrend and a causal band-pass of a padded window."""
    cols = [c.split(" ")[0] for c in COV_SCHEMA.split(", ")]
    by = {r["channel"]: r for _, r in pdf.iterrows()}
    if not {"X", "Y", "Z"} <= set(by):
        return pd.DataFrame(columns=cols)
    first = by["X"]
    rate = float(first["sample_rate"])
    start_us = pd.Timestamp(first["start_time"]).value // 1000
    pick = int(round((pd.Timestamp(first["pick_time"]).value // 1000 - start_us) * rate / 1e6))
    lead = int(0.1 * rate)
    n_win = max(4, int(window_s * rate))
    a, b = pick - lead, pick + n_win
    arrays = [np.asarray(by[c]["samples"], dtype=float) for c in ("X", "Y", "Z")]
    if a < 0 or any(len(x) < b for x in arrays) or any(np.isnan(x[a:b]).any() for x in arrays):
        return pd.DataFrame(columns=cols)
    seg = np.vstack([x[a:b] for x in arrays])
    i = np.arange(seg.shape[1], dtype=float)
    seg = seg - np.array([np.polyval(np.polyfit(i, s, 1), i) for s in seg])
    hi = min(high, 0.45 * rate)
    seg = sosfilt_batch(butter_sos(low, hi, rate), seg)[:, lead:]
    c = np.cov(seg, bias=True)
    row = {"event_id": first["event_id"], "sensor": first["sensor"], "day": first["day"],
           "c_xx": c[0, 0], "c_xy": c[0, 1], "c_xz": c[0, 2], "c_yy": c[1, 1], "c_yz": c[1, 2], "c_zz": c[2, 2],
           "rx": first["rx"], "ry": first["ry"], "rz": first["rz"],
           "zx": first["zx"], "zy": first["zy"], "zz": first["zz"]}
    return pd.DataFrame([row], columns=cols)


def score_sums(pdf: pd.DataFrame, n_grid: int) -> pd.DataFrame:
    """Per (sensor, day): the sum over picks of each candidate's score."""
    z = pdf[["zx", "zy", "zz"]].iloc[0].to_numpy(dtype=float)
    xs, ys = candidate_axes(z, n_grid)
    zs = np.broadcast_to(z / np.linalg.norm(z), xs.shape)
    r = pdf[["rx", "ry", "rz"]].to_numpy(dtype=float)
    r = r / np.linalg.norm(r, axis=1, keepdims=True)
    cov = np.zeros((len(pdf), 3, 3))
    for (p, q), name in {(0, 0): "c_xx", (0, 1): "c_xy", (0, 2): "c_xz", (1, 1): "c_yy", (1, 2): "c_yz",
                         (2, 2): "c_zz"}.items():
        cov[:, p, q] = cov[:, q, p] = pdf[name].to_numpy(dtype=float)
    u = np.stack([r @ xs.T, r @ ys.T, r @ zs.T], axis=2)
    along = np.einsum("pcj,pjk,pck->pc", u, cov, u)
    total = np.trace(cov, axis1=1, axis2=2)[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        score = np.where(total - along > 0, along / (total - along), 0.0)
    return pd.DataFrame({"sensor": [pdf["sensor"].iloc[0]], "n_picks": [len(pdf)],
                         "scores": [score.sum(axis=0)]})


def estimate_orientation(traces: DataFrame, p_picks: DataFrame, origins: DataFrame, sensors: DataFrame,
                         window_s: float = 0.015, low: float = 100.0, high: float = 1000.0,
                         n_grid: int = 100) -> DataFrame:
    """Best X and Y axes per triaxial sensor, their score and the angle between
    the found X axis and the inventory's; uniaxial sensors keep their cosines.

    ``p_picks``: event_id, sensor, pick_time; ``origins``: event_id, ox, oy, oz.
    """
    real = F.filter("channels", lambda c: c["code"].isNotNull())
    inv = sensors.select("sensor", F.col("x").alias("sx"), F.col("y").alias("sy"), F.col("z").alias("sz"),
                         F.size(real).alias("n_real"), real.alias("_ch"))
    zc = F.try_element_at(F.filter("_ch", lambda c: c["code"] == "Z"), F.lit(1))
    xc = F.try_element_at(F.filter("_ch", lambda c: c["code"] == "X"), F.lit(1))
    inv = inv.select("sensor", "sx", "sy", "sz", "n_real", zc["cx"].alias("zx"), zc["cy"].alias("zy"),
                     zc["cz"].alias("zz"), xc["cx"].alias("inv_xx"), xc["cy"].alias("inv_xy"),
                     xc["cz"].alias("inv_xz"))
    tri = inv.where((F.col("n_real") == 3) & F.col("zx").isNotNull())
    tri_b = checked_broadcast(tri)
    p = p_picks.join(origins, "event_id").join(tri_b, "sensor")
    norm = F.sqrt((F.col("sx") - F.col("ox")) ** 2 + (F.col("sy") - F.col("oy")) ** 2
                  + (F.col("sz") - F.col("oz")) ** 2)
    p = p.where(norm > 0).select("event_id", "sensor", "pick_time", F.to_date("pick_time").alias("day"),
                                 ((F.col("sx") - F.col("ox")) / norm).alias("rx"),
                                 ((F.col("sy") - F.col("oy")) / norm).alias("ry"),
                                 ((F.col("sz") - F.col("oz")) / norm).alias("rz"), "zx", "zy", "zz")
    t = traces.select("event_id", "sensor", "channel", "start_time", "sample_rate", "samples").join(
        p, ["event_id", "sensor"])
    cov = t.groupBy("event_id", "sensor").applyInPandas(lambda g: pick_covariance(g, window_s, low, high),
                                                        COV_SCHEMA)
    daily = cov.groupBy("sensor", "day").applyInPandas(lambda g: score_sums(g, n_grid),
                                                       "sensor string, n_picks long, scores array<double>")
    per = daily.select("sensor", "n_picks", F.posexplode("scores").alias("candidate", "score")) \
        .groupBy("sensor", "candidate").agg(F.sum("score").alias("score"), F.sum("n_picks").alias("n_picks"))
    best = per.groupBy("sensor").agg(F.max_by(F.struct("candidate", "score", "n_picks"),
                                              F.struct("score", (-F.col("candidate")).alias("_c"))).alias("_b"))
    best = best.select("sensor", "_b.*").join(tri_b, "sensor")
    axes = _axes_udf(n_grid)
    best = best.withColumn("_ax", axes(F.col("zx"), F.col("zy"), F.col("zz"), F.col("candidate")))
    cos_angle = F.abs(F.col("_ax.x1") * F.col("inv_xx") + F.col("_ax.x2") * F.col("inv_xy")
                      + F.col("_ax.x3") * F.col("inv_xz"))
    tri_out = best.select("sensor", F.lit("waveforms").alias("method"), F.col("n_picks").cast("long"),
                          (F.col("score") / F.col("n_picks")).alias("mean_score"),
                          F.array("_ax.x1", "_ax.x2", "_ax.x3").alias("x_axis"),
                          F.array("_ax.y1", "_ax.y2", "_ax.y3").alias("y_axis"),
                          F.array("zx", "zy", "zz").alias("z_axis"),
                          F.degrees(F.acos(F.least(F.lit(1.0), cos_angle))).alias("x_axis_change_deg"))
    uni = inv.where(F.col("n_real") < 3).select(
        "sensor", F.lit("inventory").alias("method"), F.lit(0).cast("long").alias("n_picks"),
        F.lit(None).cast("double").alias("mean_score"), F.lit(None).cast("array<double>").alias("x_axis"),
        F.lit(None).cast("array<double>").alias("y_axis"), F.array("zx", "zy", "zz").alias("z_axis"),
        F.lit(None).cast("double").alias("x_axis_change_deg"))
    return tri_out.unionByName(uni)


def _axes_udf(n_grid: int):
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("x1 double, x2 double, x3 double, y1 double, y2 double, y3 double")
    def axes(zx: pd.Series, zy: pd.Series, zz: pd.Series, cand: pd.Series) -> pd.DataFrame:
        rows = []
        for a, b, c, k in zip(zx, zy, zz, cand):
            xs, ys = candidate_axes(np.array([a, b, c]), n_grid)
            rows.append(list(xs[int(k)]) + list(ys[int(k)]))
        return pd.DataFrame(rows, columns=["x1", "x2", "x3", "y1", "y2", "y3"])

    return axes

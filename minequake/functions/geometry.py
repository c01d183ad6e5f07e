"""Geometry in the local mine grid (metres, z up)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def distance3d(ax: Column, ay: Column, az: Column, bx: Column, by: Column, bz: Column) -> Column:
    """Euclidean distance between two points."""
    return F.sqrt((ax - bx) ** 2 + (ay - by) ** 2 + (az - bz) ** 2)


def azimuth(dx: Column, dy: Column) -> Column:
    """Azimuth of a direction from grid north (y), clockwise, in radians in [0, 2 pi)."""
    return F.pmod(F.atan2(dx, dy) + F.lit(2 * math.pi), F.lit(2 * math.pi))


def takeoff(dz: Column, length: Column) -> Column:
    """Angle from the downward vertical, z up; null for a zero length."""
    return F.when(length > 0, F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), -dz / length))))


def angle_degrees(x: Column) -> Column:
    """Radians to degrees with null as 0."""
    return F.coalesce(F.degrees(x), F.lit(0.0))


def point_on_line(p1: tuple, p2: tuple, m1: Column, m2: Column, m: Column,
                  legacy: bool = False) -> Column:
    """Position at chainage ``m`` on the line through two surveyed points.

    ``p1`` and ``p2`` are (x, y, z) Columns at chainages ``m1`` and ``m2``. The
    anchor is the higher-chainage point when ``m`` lies above both, else the
    lower one; the position is ``anchor + (m - anchor chainage) * u`` with ``u``
    the unit vector towards higher chainage. Coincident points or equal
    chainages give null. ``legacy`` reverses ``u`` whenever the anchor is
    ``p1``, as older blast logs did.
    """
    hi_is_p1 = m1 > m2
    hx = F.when(hi_is_p1, p1[0]).otherwise(p2[0])
    hy = F.when(hi_is_p1, p1[1]).otherwise(p2[1])
    hz = F.when(hi_is_p1, p1[2]).otherwise(p2[2])
    lx = F.when(hi_is_p1, p2[0]).otherwise(p1[0])
    ly = F.when(hi_is_p1, p2[1]).otherwise(p1[1])
    lz = F.when(hi_is_p1, p2[2]).otherwise(p1[2])
    mh = F.greatest(m1, m2)
    ml = F.least(m1, m2)
    dx, dy, dz = hx - lx, hy - ly, hz - lz
    norm = F.sqrt(dx * dx + dy * dy + dz * dz)
    above = (m > mh)
    ax = F.when(above, hx).otherwise(lx)
    ay = F.when(above, hy).otherwise(ly)
    az = F.when(above, hz).otherwise(lz)
    am = F.when(above, mh).otherwise(ml)
    sign = F.lit(1.0)
    if legacy:
        anchor_is_p1 = (above & hi_is_p1) | (~above & ~hi_is_p1)
        sign = F.when(anchor_is_p1, F.lit(-1.0)).otherwise(F.lit(1.0))
    step = (m - am) * sign / norm
    ok = (norm > 0) & (m1 != m2)
    return F.when(ok, F.struct((ax + step * dx).alias("x"), (ay + step * dy).alias("y"),
                               (az + step * dz).alias("z")))


def ray_basis(ex: Column, ey: Column, ez: Column, sx: Column, sy: Column, sz: Column) -> Column:
    """Unit ray directions from an event to a sensor: ``p`` along the ray, ``sh``
    horizontal and normal to it, ``sv = p x sh``; each a struct of x, y, z. A
    vertical ray takes ``sh`` along grid east; a zero-length ray gives nulls."""
    dx, dy, dz = sx - ex, sy - ey, sz - ez
    n = F.sqrt(dx * dx + dy * dy + dz * dz)
    px, py, pz = dx / n, dy / n, dz / n
    h = F.sqrt(px * px + py * py)
    shx = F.when(h > 1e-12, -py / h).otherwise(F.lit(1.0))
    shy = F.when(h > 1e-12, px / h).otherwise(F.lit(0.0))
    shz = F.lit(0.0)
    ok = n > 0

    def vec(x, y, z):
        return F.when(ok, F.struct(x.alias("x"), y.alias("y"), z.alias("z")))

    return F.struct(vec(px, py, pz).alias("p"), vec(shx, shy, shz).alias("sh"),
                    vec(py * shz - pz * shy, pz * shx - px * shz, px * shy - py * shx).alias("sv"))

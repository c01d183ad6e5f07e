"""Supplied travel-time grids: places on nodes, on faces and outside, and residuals worked out by hand."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from minequake.operators import travel_times as tt
from minequake.plans import calibration
from tests.oracle import assert_same

GRID = "sensor string, phase string, x0 double, y0 double, z0 double, spacing double, nx int, ny int, nz int, times array<double>"


def plane(x, y, z):
    """A made-up travel time that trilinear interpolation must give back exactly."""
    return 0.5 + 0.001 * x + 0.002 * y - 0.003 * z


def grid(sensor, phase, nx=3, ny=2, nz=4, **changes):
    times = [plane(10.0 * i, 5 + 10.0 * j, -20 + 10.0 * k) for i in range(nx) for j in range(ny) for k in range(nz)]
    return tuple({"sensor": sensor, "phase": phase, "x0": 0.0, "y0": 5.0, "z0": -20.0, "spacing": 10.0,
                  "nx": nx, "ny": ny, "nz": nz, "times": times, **changes}.values())


def test_times_inside_on_faces_and_outside(spark):
    first, later = datetime(2026, 1, 1), datetime(2026, 2, 1)
    models = [("b", first, [grid("s", "P", spacing=None), grid("s", "P"), grid("s", "P", spacing=99.0), grid("t", "P", ny=1)]),
              ("a", first, [grid("s", "P", x0=500.0)]), ("c", later, []), ("d", later, None)]
    grids = tt.supplied_grids(spark.createDataFrame(models, f"model_id string, valid_from timestamp, grids array<struct<{GRID}>>"))
    assert grids.count() == 2
    inside = [(0.0, 5.0, -20.0), (20.0, 15.0, 10.0), (7.5, 6.0, 9.0), (20.0, 9.0, -3.0)]
    outside = [(-0.01, 5.0, 0.0), (20.5, 5.0, 0.0), (5.0, 5.0, 10.1), (None, 5.0, 0.0)]
    rows = [("s", "P", *p) for p in inside + outside] + [("s", "S", *inside[0]), ("t", "P", 7.5, 5.0, 0.0), ("t", "P", 7.5, 6.0, 0.0)]
    found = tt.with_grid_time(spark.createDataFrame(rows, "sensor string, phase string, x double, y double, z double"), grids).collect()
    assert len(found) == len(inside) + 1
    assert all(r["travel_time"] == pytest.approx(plane(r["x"], r["y"], r["z"])) for r in found)


def test_corrections_by_hand(spark):
    start = datetime(2026, 3, 2)
    rows = [("e", "a", 1.0, 0.30), ("e", "b", 1.5, 0.30), ("e", "c", 2.0, 0.60), ("f", "a", 5.0, 1.0), ("f", "b", 5.5, 1.0), ("alone", "a", 9.0, 1.0)]
    arrivals = spark.createDataFrame([(e, s, "P", start + timedelta(seconds=t), t - late) for e, s, t, late in rows],
                                     "event_id string, sensor string, phase string, pick_time timestamp, travel_time double")
    got = {r["sensor"]: (r["n_arrivals"], round(r["correction"], 9), round(r["spread"], 9)) for r in tt.station_corrections(arrivals).collect()}
    assert got == {"a": (2, -0.05, 0.05), "b": (2, -0.05, 0.05), "c": (1, 0.2, 0.0)}


def test_speeds_match_sql_over_several_models(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    found = calibration.velocity_calibration(spark, root)
    assert found.count() == 6
    with open(os.path.join(os.path.dirname(calibration.__file__), "velocity_calibration.sql")) as sql:
        assert_same(found, root, sql.read())

"""Location by picks against a search of every node."""

from __future__ import annotations

import numpy as np
import pytest

from minequake.operators import grid as gr

SENSORS = np.array([[1200.0, 2100, -900], [2500, 3200, -200], [1300, 3100, -150], [2400, 2200, -800], [1800, 2600, -500], [1800, 2600, -100]])


def made_up_picks() -> list[tuple]:
    """Clean, noisy and wrong picks, ties, repeated picks, and an event with too few."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(24):
        at = rng.uniform([900, 1900, -1100], [2700, 3400, 0])
        sensors = SENSORS[[4, 5, 4, 5]] if i % 6 == 5 else SENSORS
        phases = rng.choice(["P", "S"], len(sensors))
        late = np.sqrt(((sensors - at) ** 2).sum(axis=1)) / np.where(phases == "P", gr.VP, gr.VS) + rng.normal(0, [0.001, 0.05, 2, 5e5][i % 4], len(sensors))
        rows += [(f"e{i}", str(p), int(1.7e15 + t * 1e6), *map(float, s)) for p, t, s in zip(phases, late, sensors)]
    return rows + rows[:3] + [("few", "P", 5, 1.0, 2.0, 3.0)] * 3


def every_node(rows: list[tuple], grid: gr.Grid) -> tuple:
    ix, iy, iz, *places = grid.coords()
    us = np.array([r[2] for r in rows])
    v = np.array([gr.VP if r[1] == "P" else gr.VS for r in rows])
    r = ((us - us.min()) / 1e6)[:, None] - np.sqrt(sum((p - np.array([r[3 + i] for r in rows])[:, None]) ** 2 for i, p in enumerate(places))) / v[:, None]
    spread = ((r - r.mean(axis=0)) ** 2).mean(axis=0)
    k = int(np.argmin(spread))
    return int(ix[k]), int(iy[k]), int(iz[k]), pytest.approx(np.sqrt(spread[k]), rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("grid", [gr.Grid(), gr.Grid(nx=4, ny=1, nz=2, spacing=300.0), gr.Grid(nx=10, ny=11, nz=12, spacing=120.0)])
def test_the_best_of_every_node_is_found(spark, grid):
    rows = made_up_picks()
    found = gr.grid_search_picks(spark.createDataFrame(rows, "event_id string, phase string, pick_us long, sx double, sy double, sz double"), grid)
    got = {r["event_id"]: (r["ix"], r["iy"], r["iz"], r["rms"]) for r in found.collect()}
    events = {r[0] for r in rows} - {"few"}
    assert got == {e: every_node([r for r in rows if r[0] == e], grid) for e in events}
    # Groups of a few rows each cost more to turn into pandas frames than to search.
    assert "FlatMapGroupsInArrow" in found._jdf.queryExecution().toString()

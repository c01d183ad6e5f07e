"""Stacked envelopes against a direct sum over nodes and origin times."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from minequake.operators import stacking as st


def test_search_equals_the_direct_sum_in_bounded_memory():
    rng = np.random.default_rng(4)
    envs = [(rng.random(300 - 7 * i), 5_000_000 + 6000 * i, 0.002, *rng.uniform(0, 900, 3)) for i in range(5)]
    nodes = rng.uniform(0, 900, (1500, 3))
    tracemalloc.start()
    node, origin, power, start = st.stack_search(envs, nodes, 5000.0, 500.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2e6

    def stacked(n, o):
        total = 0.0
        for env, t, _, *place in envs:
            at = o + round(float(np.linalg.norm(nodes[n] - place)) / 5000.0 * 500.0) - round((t - start) * 5e-4)
            total += env[at] if 0 <= at < len(env) else 0.0
        return total / len(envs)

    assert power == pytest.approx(stacked(node, origin))
    assert power >= max(stacked(n, o) for n in range(0, 1500, 25) for o in range(-100, 320)) - 1e-12

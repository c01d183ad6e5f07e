"""Filtering in blocks against the sample-by-sample recursion."""

from __future__ import annotations

import numpy as np
import pytest

from minequake.operators.response import butter_sos, sosfilt_batch


def _loop(sos, x):
    for b0, b1, b2, _, a1, a2 in sos:
        z1 = z2 = 0.0
        out = []
        for v in x:
            y = b0 * v + z1
            z1, z2 = b1 * v - a1 * y + z2, b2 * v - a2 * y
            out.append(y)
        x = out
    return x


@pytest.mark.parametrize("low, high", [(15.0, None), (60.0, 500.0)])
@pytest.mark.parametrize("n", [0, 1, 32, 500])
def test_blocks_match_the_loop(low, high, n):
    x = np.random.default_rng(n).normal(size=(3, n))
    x[1, n // 2:n // 2 + 1] = np.nan
    sos = butter_sos(low, high, 3000.0)
    got = sosfilt_batch(sos, x)
    assert got.shape == x.shape
    for row, want in zip(got, x):
        assert row == pytest.approx(_loop(sos, want), rel=1e-9, abs=1e-11, nan_ok=True)

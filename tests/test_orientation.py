"""Orientation search recovers known horizontal axes from made-up P particle motion."""

from __future__ import annotations

import numpy as np
import pandas as pd

from minequake.operators import orientation as ori


def test_candidates_are_orthonormal_to_z():
    z = np.array([0.2, -0.3, 0.93])
    xs, ys = ori.candidate_axes(z, 30)
    zn = z / np.linalg.norm(z)
    assert np.allclose(xs @ zn, 0, atol=1e-12)
    assert np.allclose(np.linalg.norm(xs, axis=1), 1)
    assert np.allclose(np.einsum("ij,ij->i", xs, ys), 0, atol=1e-12)


def test_score_sums_pick_the_true_axes():
    rng = np.random.default_rng(5)
    z = np.array([0.1, 0.2, 0.97])
    z = z / np.linalg.norm(z)
    xs, ys = ori.candidate_axes(z, 100)
    true = 1234
    x_true, y_true = xs[true], ys[true]
    rows = []
    for k in range(6):
        ray = rng.normal(size=3)
        ray /= np.linalg.norm(ray)
        motion = np.outer(rng.normal(size=90), ray) + 0.01 * rng.normal(size=(90, 3))
        chans = np.stack([motion @ x_true, motion @ y_true, motion @ z])
        c = np.cov(chans, bias=True)
        rows.append({"sensor": "s", "c_xx": c[0, 0], "c_xy": c[0, 1], "c_xz": c[0, 2], "c_yy": c[1, 1],
                     "c_yz": c[1, 2], "c_zz": c[2, 2], "rx": ray[0], "ry": ray[1], "rz": ray[2],
                     "zx": z[0], "zy": z[1], "zz": z[2]})
    out = ori.score_sums(pd.DataFrame(rows), 100)
    best = int(np.argmax(out["scores"].iloc[0]))
    assert abs(float(xs[best] @ x_true)) > 0.999
    assert int(out["n_picks"].iloc[0]) == 6

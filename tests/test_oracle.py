"""Each job with reference SQL beside it matches DuckDB over the same tables."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.oracle import assert_same

PLANS_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "minequake", "plans")
MODULES = ("catalog", "production", "events", "waveforms", "detection", "alerts", "calibration")
SQL_NAMES = sorted(f[:-4] for f in os.listdir(PLANS_DIR) if f.endswith(".sql"))


def job(name):
    for m in MODULES:
        mod = importlib.import_module(f"minequake.plans.{m}")
        fn = getattr(mod, name, None)
        if fn is not None and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", SQL_NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    with open(os.path.join(PLANS_DIR, f"{name}.sql")) as fh:
        sql = fh.read()
    assert_same(job(name)(spark, root), root, sql)

"""Event bundles as messages: exact round trips, and damaged messages set aside."""

from __future__ import annotations

import os

import numpy as np

from minequake.operators import traces as tr
from minequake.plans import exchange
from minequake.plans.events import sensor_bundles


def test_samples_and_picks_survive_the_messages(spark, sf01, odd):
    for root in (sf01, odd):
        got = {(r["event_id"], r["sensor"]): r for r in exchange.exchange_event_bundles(spark, root).collect()}
        fixed = spark.read.parquet(f"{root}/event_traces.parquet").where("kind = 'fixed'")
        known = spark.read.parquet(f"{root}/quake_events.parquet").select("event_id").distinct()
        want = {(r["event_id"], r["sensor"]): r for r in tr.composite(fixed).join(known, "event_id").collect()}
        picks = {(r["event_id"], r["sensor"]): r for r in sensor_bundles(spark, root).collect()}
        assert got.keys() == want.keys() and got
        for key, row in got.items():
            assert np.array_equal(np.array(row["samples"], np.float32), np.array(want[key]["samples"], np.float32), equal_nan=True)
            assert row["start_time"] == want[key]["start_time"]
            assert row["p_time"] == (picks[key]["p_time"] if key in picks else "")


def test_damaged_messages_stop_no_other(spark, sf01, scratch):
    good = exchange.event_bundles(spark, sf01).limit(3).checkpoint()
    text = good.first()["value"]
    # Deliberately damaged copies: cut off, not JSON, without samples, with samples that are no whole numbers of bytes.
    bad = [text[:50], "oops", None, "", text.replace('"packed":"', '"packed":"%'), '{"sensor":"1","packed":"AAA="}', '{"sensor":"1"}']
    mixed = good.unionByName(spark.createDataFrame([("x", v, None) for v in bad], good.schema))
    bundles, damaged = exchange.read_bundles(mixed)
    assert bundles.count() == 3
    assert sorted(str(r["value"]) for r in damaged.collect()) == sorted(map(str, bad))


def test_each_step_of_the_exchange_runs_one_python_worker_per_task(spark, sf01):
    def python_steps(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython")

    messages = exchange.event_bundles(spark, sf01)
    assert python_steps(messages) == 0  # besides the composite's grouped step, which packs its samples itself
    assert python_steps(exchange.read_bundles(messages.checkpoint())[0]) == 1

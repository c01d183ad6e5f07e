"""The blast log over two runs: earlier blasts stay, and repeated runs change nothing."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from minequake.plans import production
from minequake.sources import catalog_io
from minequake.tables import load


def test_runs_extend_the_blast_log(spark, sf01, scratch):
    assert catalog_io.read_latest_snapshot(spark, f"{scratch}/matched") is None
    fired = {(r["heading"], r["blast_time"]) for r in production.fired_cycles(spark, sf01).collect()}
    middle = sorted(t for _, t in fired)[len(fired) // 2]
    first = production.locate_blasts(spark, sf01, as_of=middle, out=scratch).collect()
    second = production.locate_blasts(spark, sf01, out=scratch).collect()
    ids = [r["blast_id"] for r in second]
    assert len(ids) == len(set(ids))
    assert {(r["heading"], r["blast_time"]) for r in second} >= fired
    assert 0 < len(first) < len(second)
    kept = {r["blast_id"]: r for r in second}
    assert all(kept[r["blast_id"]] == r for r in first if r["correctness"] == "Accurate")
    assert {r["blast_id"] for r in first} <= set(ids)
    again = production.locate_blasts(spark, sf01, out=scratch).collect()
    assert sorted(again, key=str) == sorted(second, key=str)


def test_no_cycle_has_fired_before_the_log_begins(spark, sf01):
    first = load(spark, sf01, "allocations").agg(F.min("time")).first()[0]
    assert production.locate_blasts(spark, sf01, as_of=first - timedelta(days=1)).count() == 0

"""Boundary cases of the inequalities in the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from minequake.functions.geometry import point_on_line
from minequake.functions.text import log_heading_keys, survey_heading_keys
from minequake.operators import alerts as al
from minequake.operators import blasts as bz
from minequake.operators import catalog as cat
from minequake.operators import events as ev
from minequake.operators import production as pr

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_magnitude_classes_edges(spark):
    rows = [(f"e{i}", ts(3600 * i), "accepted", "seismic event", m) for i, m in enumerate([-1.01, -1.0, 0.0, 1.0])]
    c = spark.createDataFrame(rows, "event_id string, time_utc timestamp, status string, event_type string, magnitude double")
    out = cat.magnitude_histogram(c, "d").collect()
    assert len(out) == 1
    r = out[0]
    assert (r.below_minus1, r.minus1_to_0, r.zero_to_1, r.one_and_up, r.total) == (1, 1, 1, 1, 4)


def test_histogram_fills_empty_days_and_sunday_weeks(spark):
    rows = [("a", dt.datetime(2026, 3, 1, 12), "accepted", "seismic event", 0.5),
            ("b", dt.datetime(2026, 3, 4, 12), "accepted", "seismic event", 0.5)]
    c = spark.createDataFrame(rows, "event_id string, time_utc timestamp, status string, event_type string, magnitude double")
    days = cat.magnitude_histogram(c, "d").orderBy("bin_start").collect()
    assert [r.total for r in days] == [1, 0, 0, 1]
    weeks = cat.magnitude_histogram(c, "w").collect()
    assert [str(r.bin_start) for r in weeks] == ["2026-03-01"]


def test_cycle_starts_at_exactly_fifteen_hours(spark):
    rows = [(i, "20260302P1", ts(3600 * h), "H1", "DRL", "E1", "O1") for i, h in enumerate([0, 14, 28, 43])]
    a = spark.createDataFrame(rows, "allocation_id long, shift_key string, time timestamp, location_code string, "
                                    "status_code string, equipment_code string, operator_code string")
    cyc = pr.cycle_bounds(a, ts(3600 * 50)).orderBy("start_time").collect()
    assert [r.start_time for r in cyc] == [ts(0), ts(43 * 3600)]
    assert [r.last_cycle for r in cyc] == ["Past", "Last Cycle"]
    assert cyc[0].end_time == ts(43 * 3600)


def test_fill_chainage_running_max_and_min(spark):
    a = spark.createDataFrame([(i, "k", ts(i), "H1", "DRL", "E", "O") for i in range(4)],
                              "allocation_id long, shift_key string, time timestamp, location_code string, "
                              "status_code string, equipment_code string, operator_code string")
    m = spark.createDataFrame([(0, "CHAINAGE", 10.0), (1, "CHAINAGE", 30.0), (2, "CHAINAGE", 20.0), (3, "CHAINAGE", None)],
                              "allocation_id long, measure_code string, value double")
    last = pr.fill_chainage(a, m).where("allocation_id = 3").first()
    assert (last.max_chainage, last.min_chainage) == (30.0, 10.0)


def test_heading_keys(spark):
    df = spark.createDataFrame([("AB12-CD34-EF-G1",), ("AB12-CD34-__-G1",), ("AB12-CD34-EF",)], "n string")
    got = {r.n: (r.k.short_key, r.k.exact_key) for r in df.select("n", log_heading_keys(F.col("n")).alias("k")).collect()}
    assert got["AB12-CD34-EF-G1"] == ("AB12-CD34-EF", "AB12-CD34-EF-G1")
    assert got["AB12-CD34-__-G1"] == ("AB12-CD34-____", "AB12-CD34-____-G1")
    assert got["AB12-CD34-EF"] == ("AB12-CD34-EF", "AB12-CD34")
    sv = spark.createDataFrame([("N1-AB12-CD34-____",), ("N1-AB12-CD34",)], "n string")
    got = {r.n: (r.k.short_key, r.k.exact_key) for r in sv.select("n", survey_heading_keys(F.col("n")).alias("k")).collect()}
    assert got["N1-AB12-CD34-____"] == ("AB12-CD34", "AB12-CD34")
    assert got["N1-AB12-CD34"] == ("N1-AB12-CD34", "N1-AB12-CD34")


def _blast(spark, rows):
    return spark.createDataFrame(rows, "blast_id string, blast_time timestamp, heading string, chainage double, "
                                       "short_key string, exact_key string")


def _segments(spark, rows):
    return spark.createDataFrame(rows, "short_key string, exact_key string, survey_heading string, c_from double, "
                                       "c_to double, from_x double, from_y double, from_z double, to_x double, "
                                       "to_y double, to_z double, excavated timestamp")


def test_chainage_interval_is_half_open(spark):
    bl = _blast(spark, [("b1", ts(0), "H", 5.0, "K", "K")])
    seg = _segments(spark, [("K", "K", "s", 0.0, 5.0, 0.0, 0.0, 0.0, 1.0, 1.0, 1.0, ts(0)),
                            ("K", "K", "s", 5.0, 10.0, 0.0, 0.0, 0.0, 2.0, 2.0, 2.0, ts(0))])
    r = bz.match_by_chainage(bl, seg).collect()
    assert len(r) == 1 and r[0].c_from == 5.0 and r[0].x == 2


def test_as_of_passes_exclude_zero_and_fourteen_days(spark):
    day = 86400
    bl = _blast(spark, [("late", ts(14 * day), "H", None, "K", "K"), ("same", ts(0), "H", None, "K", "K"),
                        ("ok", ts(13 * day), "H", None, "K", "K")])
    acc = spark.createDataFrame([("a", ts(0), "H", 1.0, None, None, 9.0, 9.0, 9.0, "Accurate")],
                                "blast_id string, blast_time timestamp, heading string, chainage double, c_from double, "
                                "c_to double, x double, y double, z double, correctness string")
    got = {r.blast_id for r in bz.match_by_previous_blast(bl, acc).collect()}
    assert got == {"ok"}
    seg = _segments(spark, [("K", "K", "s", 0.0, 1.0, 0.0, 0.0, 0.0, 5.0, 5.0, 5.0, ts(0))])
    got = {r.blast_id for r in bz.match_by_survey_date(bl, seg).collect()}
    assert got == {"ok"}


def test_point_on_line_and_legacy(spark):
    df = spark.createDataFrame([(10.0, 0.0, 0.0, 5.0, 0.0, 0.0, 10.0, 5.0, 12.0)],
                               "x1 double, y1 double, z1 double, x2 double, y2 double, z2 double, m1 double, m2 double, m double")
    p1 = (F.col("x1"), F.col("y1"), F.col("z1"))
    p2 = (F.col("x2"), F.col("y2"), F.col("z2"))
    r = df.select(point_on_line(p1, p2, F.col("m1"), F.col("m2"), F.col("m")).alias("p"),
                  point_on_line(p1, p2, F.col("m1"), F.col("m2"), F.col("m"), legacy=True).alias("q")).first()
    assert (r.p.x, r.q.x) == (12.0, 8.0)


def test_noise_gate_keeps_exact_threshold(spark):
    df = spark.createDataFrame([("a", 0.1), ("b", 0.0999), ("c", None)], "event_id string, signal_score double")
    assert {r.event_id for r in ev.gate_noise(df, 0.1).collect()} == {"a", "c"}


def test_blast_windows_are_half_open(spark):
    # UTC 22:30 is 06:30 local, UTC 00:30 is 08:30 local.
    df = spark.createDataFrame([("a", "blast", dt.datetime(2026, 3, 1, 22, 30)), ("b", "blast", dt.datetime(2026, 3, 2, 0, 30))],
                               "event_id string, event_type string, time_utc timestamp")
    got = {r.event_id: r.t for r in df.select("event_id", ev.label_blasts(F.col("event_type"), F.col("time_utc")).alias("t")).collect()}
    assert got == {"a": "underground blast", "b": "other blast"}


def test_severity_levels(spark):
    df = spark.createDataFrame([(-0.1,), (0.0,), (1.0,), (2.5,)], "m double")
    assert [r.l for r in df.select(al.severity(F.col("m")).alias("l")).collect()] == [-1, 0, 1, 2]


def test_heartbeat_levels_and_notifications(spark):
    silences = [5, 6, 15, 16, 7, 1]
    st = spark.createDataFrame([("svc", ts(60 * (i + 1)), float(s)) for i, s in enumerate(silences)],
                               "source string, check_time timestamp, silence_minutes double")
    out = al.silence_states(st).orderBy("check_time").collect()
    assert [r.alert_level for r in out] == [0, 1, 1, 2, 1, 0]
    assert [i + 1 for i, r in enumerate(out) if r.notify] == [2, 4, 5]


def test_heartbeat_level2_repeats_every_recurrence(spark):
    st = spark.createDataFrame([("svc", ts(60 * i), 20.0 + i) for i in range(130)],
                               "source string, check_time timestamp, silence_minutes double")
    out = al.silence_states(st, recurrence=60).orderBy("check_time").collect()
    assert [i for i, r in enumerate(out) if r.notify] == [0, 60, 120]


def test_heartbeat_as_of_lookup(spark):
    # Made-up heartbeats: heard at minute 0 and minute 10, checks run to minute 20.
    rows = [("svc", ts(1), '{"last_heard": "%s"}' % ts(0).isoformat()),
            ("svc", ts(601), '{"last_heard": "%s"}' % ts(600).isoformat()),
            ("svc", ts(1200), '{"last_heard": "bad"}')]
    hb = spark.createDataFrame(rows, "source string, received_at timestamp, message string")
    out = {r.check_time: r.silence_minutes for r in al.heartbeat_alerts(hb).collect()}
    assert out[ts(540)] == 9.0 and out[ts(600)] == 0.0 and out[ts(1200)] == 10.0


def test_parse_heartbeat_formats(spark):
    # Made-up messages in each accepted format, plus broken ones.
    msgs = ['{"last_heard": "2026-03-02T00:00:01.5Z"}', '{"last_heard": "2026-03-02T00:00:01.5+00:00"}',
            '{"last_heard": "2026-03-02T00:00:01.5"}', '{"last_heard": 1772409601.5}', '{"last_heard": "x"}',
            '{"last_heard": "2026-03', None]
    df = spark.createDataFrame([("s", ts(0), m) for m in msgs], "source string, received_at timestamp, message string")
    got = [r.last_heard for r in al.parse_heartbeats(df).collect()]
    assert got[:4] == [dt.datetime(2026, 3, 2, 0, 0, 1, 500000)] * 4
    assert got[4:] == [None, None, None]


def test_upsert_replace_and_ignore(spark):
    t = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "event_id string, v double")
    u = spark.createDataFrame([("b", 20.0), ("c", 30.0)], "event_id string, v double")
    from minequake.sources.catalog_io import upsert
    rep = {r.event_id: r.v for r in upsert(t, u, "event_id", "replace").collect()}
    ign = {r.event_id: r.v for r in upsert(t, u, "event_id", "ignore").collect()}
    assert rep == {"a": 1.0, "b": 20.0, "c": 30.0}
    assert ign == {"a": 1.0, "b": 2.0, "c": 30.0}
    again = {r.event_id: r.v for r in upsert(upsert(t, u, "event_id", "replace"), u, "event_id", "replace").collect()}
    assert again == rep

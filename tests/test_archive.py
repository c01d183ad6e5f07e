"""Waveform archive, velocity model and failure routing jobs on small made-up rows."""

from __future__ import annotations

import datetime as dt
import struct
from minequake.sources import waveform_files as wf


def record(length: int, start_second: int, samples, factor: int = 6000, multiplier: int = 1) -> bytes:
    """A made-up float32 record of ``length`` bytes."""
    head = b"000001D " + b"17   " + b"00" + b"Z  " + b"MQ" + struct.pack(
        ">HHBBBBHHhhBBBBiHH", 2026, 61, 0, 0, start_second, 0, 0, len(samples), factor, multiplier, 0, 0, 0, 1, 0, 64, 48)
    head += struct.pack(">HHBBBB", 1000, 0, 4, 1, length.bit_length() - 1, 0)
    return (head.ljust(64, b"\0") + struct.pack(f">{len(samples)}f", *samples)).ljust(length, b"\0")


def test_records_of_any_length_are_split_and_short_tails_dropped(spark):
    long = [record(4096, 1, range(1008)), record(4096, 2, [1.5], -2, 1), record(4096, 1, [float("nan")], 100, -10)]
    files = [("a.mseed", b"".join(long) + long[0][:900]), ("b.mseed", record(512, 3, [7.0])), ("c.mseed", b""), ("d.mseed", None)]
    records = wf.split_records(spark.createDataFrame(files, "path string, content binary"))
    got = {(r["file"], r["record_index"]): r for r in records.collect()}
    assert sorted(got) == [("a.mseed", 0), ("a.mseed", 1), ("a.mseed", 2), ("b.mseed", 0)]
    assert got["a.mseed", 0]["samples"] == list(range(1008))
    assert [got["a.mseed", i]["sample_rate"] for i in range(3)] == [6000.0, 0.5, 10.0]
    assert got["a.mseed", 2]["samples"][0] != got["a.mseed", 2]["samples"][0]
    assert got["b.mseed", 0]["start_time"] == dt.datetime(2026, 3, 2, 0, 0, 3)
    blocks = {(r["file"], r["start_time"].second): bytes(r["block"]) for r in wf.regroup_records(records).collect()}
    assert blocks["a.mseed", 1] == long[0] + long[2]


def test_files_pair_by_folder_and_stem(spark):
    paths = ["2026/a.xml", "2026/a.mseed", "2027/a.xml", "b.MSEED", "2026/a.xml", "note.txt"]
    got = wf.pair_event_files(spark.createDataFrame([(p,) for p in paths], "path string")).collect()
    assert sorted((r["folder"], r["stem"], r["status"], r["reason"]) for r in got) == [
        ("", "b", "rejected", "no event file"), ("2026", "a", "paired", None), ("2027", "a", "rejected", "no waveform file")]

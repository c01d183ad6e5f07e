"""Recording segments of a chunk feed, each a little longer than the window it belongs to.

Windows have a fixed length from the epoch, so a chunk can be cut by itself and its pieces put in a table in any
order. A window's pieces are then joined in time order: samples seen before are skipped, and a gap or another
sample rate starts a new segment. Every sample is in a segment, and consecutive windows share their overlap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minequake.operators.recordings import cut_by_window

AXES = ("x", "y", "z")
SEGMENT_SCHEMA = ("sensor string, start_time timestamp, end_time timestamp, sample_rate double, n_samples int, "
                  "x array<double>, y array<double>, z array<double>")


def join_pieces(pieces: list[tuple], max_gap_periods: float) -> list[tuple]:
    """Segments ``(start_us, rate, channels)`` of one window from its pieces of the same form, in time order.

    A channel that one of its pieces lacks is None.
    """
    segments: list[tuple] = []
    for start, rate, channels in sorted(pieces, key=lambda p: (p[0], -max(len(c) for c in p[2] if c is not None), p[1])):
        n = max(len(c) for c in channels if c is not None)
        if segments and segments[-1][1] == rate:
            first, _, parts, have = segments[-1]
            ahead = (start - first) * rate / 1e6 - have  # sample periods between the end and this piece
            skip = max(0, int(np.floor(0.25 - ahead)))
            if skip >= n:
                continue
            if ahead <= max_gap_periods - 1:
                parts.append([None if c is None else c[skip:] for c in channels])
                segments[-1] = (first, rate, parts, have + n - skip)
                continue
        segments.append((start, rate, [channels], n))
    return [(start, rate, [None if any(c is None for c in axis) else np.concatenate(axis) for axis in zip(*parts)])
            for start, rate, parts, _ in segments]


def recording_pieces(recordings: DataFrame, length_s: float, overlap_s: float) -> DataFrame:
    """Each chunk of a (streaming or batch) feed cut at the windows' bounds."""
    return cut_by_window(recordings.select("sensor", "time", "sample_rate", *AXES), list(AXES), length_s, after_s=overlap_s)


def joined_segments(pieces: DataFrame, length_s: float, max_gap_periods: float = 1.5, group_s: float = 60.0) -> DataFrame:
    """Segments from pieces in any order, some perhaps repeated. A task holds ``group_s`` of one sensor at a time."""
    types = [pa.string(), *[pa.timestamp("us", "UTC")] * 2, pa.float64(), pa.int32(), *[pa.list_(pa.float64())] * 3]
    names = [part.split()[0] for part in SEGMENT_SCHEMA.split(", ")]

    def join(key, table: pa.Table) -> pa.Table:
        windows: dict[int, list] = {}
        starts = table.column("time").cast(pa.int64()).to_pylist()
        for i, (window, start, rate) in enumerate(zip(table.column("window").to_pylist(), starts, table.column("sample_rate").to_pylist())):
            cells = [table.column(c)[i].values for c in AXES]
            windows.setdefault(window, []).append((start, rate, [None if c is None else c.to_numpy(zero_copy_only=False) for c in cells]))
        rows = []
        for _, pieces in sorted(windows.items()):
            for start, rate, channels in join_pieces(pieces, max_gap_periods):
                n = max((len(c) for c in channels if c is not None), default=0)
                rows.append((key[0].as_py(), start, start + round((n - 1) * 1e6 / rate), rate, n, *channels))
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.table([pa.array(list(c), t) for c, t in zip(columns, types)], names)

    group = F.floor(F.col("window") / max(1, int(group_s / length_s))).alias("_group")
    return pieces.groupBy("sensor", group).applyInArrow(lambda key, table: join(key, table), SEGMENT_SCHEMA)

"""Continuous trigger detection over the recording feed.

Per sensor, the chunks of a stretch of time are taken in time order; re-sent and
overlapping samples (at or before the last sample already seen) are skipped.
Each chunk becomes a composite trace (root sum of squares of its channels,
signed like the channel of greatest variance), is high-passed at the sensor's
corner (a four-corner causal Butterworth whose memory carries over from chunk
to chunk), and feeds a recursive STA/LTA whose values also carry over. A
trigger opens when the ratio rises above ``on`` and closes at the last sample
above ``off``; its amplitude is the largest filtered absolute value while open.

A gap longer than ``max_gap_s`` starts the sensor afresh: the filter memory and
averages are cleared, the start of the new run is tapered (Hann ramp of at most
``taper_s``) and the first ``lta`` seconds give no triggers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from minequake.operators.response import butter_sos

TRIGGER_SCHEMA = ("sensor string, on_time timestamp, off_time timestamp, amplitude double, max_ratio double, "
                  "sample_rate double")


def composite(x, y, z) -> np.ndarray:
    """Signed root sum of squares of the chunk's channels; NaN counts as 0."""
    chans = [np.nan_to_num(np.asarray(c, dtype=float)) for c in (x, y, z) if c is not None]
    n = min(len(c) for c in chans)
    m = np.vstack([c[:n] for c in chans])
    dom = int(np.argmax(m.var(axis=1)))
    return np.sqrt((m * m).sum(axis=0)) * np.where(m[dom] < 0, -1.0, 1.0)


class SensorDetector:
    """The per-sensor recursion: filter memory, STA, LTA and an open trigger."""

    def __init__(self, state: tuple | None, corner: float, sta: float, lta: float, on: float, off: float,
                 max_gap_s: float, taper_s: float):
        self.sta_s, self.lta_s, self.on, self.off = sta, lta, on, off
        self.max_gap_us = int(max_gap_s * 1e6)
        self.taper_s = taper_s
        self.corner = corner
        if state is None:
            self.last_us, self.rate = None, None
            self._reset()
        else:
            (self.last_us, self.rate, self.corner, self.n_seen, self.s, self.l, zi, self.open_us, self.close_us,
             self.peak, self.ratio_peak) = state
            self.zi = list(zi)
            self.sos = butter_sos(self.corner, None, self.rate) if self.rate else None

    def _reset(self):
        self.n_seen, self.s, self.l = 0, 0.0, 0.0
        self.zi = [0.0] * 8
        self.open_us = self.close_us = None
        self.peak = self.ratio_peak = 0.0
        self.sos = None

    def state(self) -> tuple:
        return (self.last_us, self.rate, self.corner, self.n_seen, self.s, self.l, list(self.zi), self.open_us,
                self.close_us, self.peak, self.ratio_peak)

    def feed(self, start_us: int, rate: float, samples: np.ndarray, out: list, sensor: str) -> None:
        dt_us = 1e6 / rate
        fresh = (self.last_us is None or rate != self.rate
                 or start_us - self.last_us > self.max_gap_us)
        if fresh:
            self._flush(out, sensor)
            self._reset()
            self.rate = rate
            self.sos = butter_sos(self.corner, None, rate)
            w = int(min(len(samples) * 0.5, self.taper_s * rate))
            if w > 0:
                samples = samples.copy()
                samples[:w] *= 0.5 * (1.0 - np.cos(np.pi * np.arange(w) / w))
        else:
            skip = int(np.floor((self.last_us - start_us) / dt_us)) + 1 if start_us <= self.last_us else 0
            if skip >= len(samples):
                return
            samples = samples[skip:]
            start_us = start_us + int(round(skip * dt_us))
        y = self._highpass(samples)
        ns = max(1, int(self.sta_s * rate))
        nl = max(1, int(self.lta_s * rate))
        cs, cl = 1.0 / ns, 1.0 / nl
        s, l, n_seen = self.s, self.l, self.n_seen
        on, off = self.on, self.off
        for i, v in enumerate(y.tolist()):
            e = v * v
            if n_seen > 0:
                s += (e - s) * cs
                l += (e - l) * cl
            n_seen += 1
            ratio = s / l if (n_seen > nl and l != 0.0) else 0.0
            t_us = start_us + int(round(i * dt_us))
            if self.open_us is None:
                if ratio > on:
                    self.open_us, self.close_us, self.peak, self.ratio_peak = t_us, t_us, abs(v), ratio
            elif ratio > off:
                self.close_us = t_us
                self.peak = max(self.peak, abs(v))
                self.ratio_peak = max(self.ratio_peak, ratio)
            else:
                self._flush(out, sensor)
        self.s, self.l, self.n_seen = s, l, n_seen
        self.last_us = start_us + int(round((len(samples) - 1) * dt_us))

    def _flush(self, out: list, sensor: str) -> None:
        if self.open_us is not None:
            out.append((sensor, self.open_us, self.close_us, self.peak, self.ratio_peak, self.rate))
        self.open_us = self.close_us = None
        self.peak = self.ratio_peak = 0.0

    def _highpass(self, x: np.ndarray) -> np.ndarray:
        y = x.tolist()
        for k, (b0, b1, b2, _, a1, a2) in enumerate(self.sos.tolist()):
            z1, z2 = self.zi[2 * k], self.zi[2 * k + 1]
            for i, xi in enumerate(y):
                yi = b0 * xi + z1
                z1 = b1 * xi - a1 * yi + z2
                z2 = b2 * xi - a2 * yi
                y[i] = yi
            self.zi[2 * k], self.zi[2 * k + 1] = z1, z2
        return np.asarray(y)


def composite_chunks(recordings):
    """Each chunk of a (streaming or batch) recording feed as one composite trace, ``samples``."""
    def convert(batches):
        for batch in batches:
            rows, traces = [], []
            for i in range(batch.num_rows):
                channels = [batch.column(c)[i].values for c in ("x", "y", "z")]
                channels = [None if c is None or not len(c) else c.to_numpy(zero_copy_only=False) for c in channels]
                if any(c is not None for c in channels):
                    rows.append(i)
                    traces.append(composite(*channels))
            kept = batch.select(["sensor", "time", "sample_rate"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(traces, pa.list_(pa.float64()))], [*kept.schema.names, "samples"])

    return recordings.select("sensor", "time", "sample_rate", "x", "y", "z").mapInArrow(
        convert, "sensor string, time timestamp, sample_rate double, samples array<double>")


def sensor_corners(sensors, default_hz: float = 15.0):
    """High-pass corner per sensor: its resonance (the lowest pole of a geophone
    response), else ``default_hz``."""
    from pyspark.sql import functions as F
    return sensors.select("sensor", F.coalesce(F.col("resonance_hz"), F.lit(float(default_hz))).alias("corner"))


def detect_triggers(composites, sensors, sta: float = 0.01, lta: float = 0.1, on: float = 5.0, off: float = 3.0,
                    max_gap_s: float = 1.0, taper_s: float = 0.01, stretch_s: float = 120.0, margin_s: float = 5.0):
    """Triggers of composite chunks that came in any order, some perhaps more than once.

    Each sensor is worked on in stretches of ``stretch_s``, so a long history is spread over tasks. A stretch starts
    ``margin_s`` early, by which time filter and averages have forgotten where they began, and ends as much later
    to close its last triggers. Sensors missing from the inventory use the default corner.
    """
    from pyspark.sql import functions as F
    from minequake.operators.grid import checked_broadcast
    from minequake.operators.recordings import cut_by_window

    def detect(key, pieces: pa.Table) -> pa.Table:
        sensor, window = (k.as_py() for k in key)
        starts, rates = pieces.column("time").cast(pa.int64()).to_pylist(), pieces.column("sample_rate").to_pylist()
        traces = [samples.values.to_numpy(zero_copy_only=False) for samples in pieces.column("samples")]
        detector = SensorDetector(None, pieces.column("corner")[0].as_py(), sta, lta, on, off, max_gap_s, taper_s)
        out: list = []
        for i in sorted(range(len(starts)), key=lambda i: (starts[i], -len(traces[i]), rates[i])):
            detector.feed(starts[i], rates[i], traces[i], out, sensor)
        detector._flush(out, sensor)
        columns = list(zip(*(o for o in out if o[1] // round(stretch_s * 1e6) == window))) or [()] * 6
        types = [pa.string(), *[pa.timestamp("us", "UTC")] * 2, *[pa.float64()] * 3]
        return pa.table([pa.array(list(c), t) for c, t in zip(columns, types)],
                        ["sensor", "on_time", "off_time", "amplitude", "max_ratio", "sample_rate"])

    pieces = cut_by_window(composites, ["samples"], stretch_s, margin_s, margin_s)
    pieces = pieces.join(checked_broadcast(sensor_corners(sensors)), "sensor", "left").withColumn("corner", F.coalesce("corner", F.lit(15.0)))
    return pieces.groupBy("sensor", "window").applyInArrow(lambda key, table: detect(key, table), TRIGGER_SCHEMA)

"""Filtering and instrument response, in Arrow batches with NumPy.

Butterworth filters are designed here by the bilinear transform (no SciPy)
and applied as second-order sections, looping over time and vectorized across
the traces of a batch. Response removal divides spectra by a damped-oscillator
sensor model with a water level.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from minequake.functions.udf import lazy_pandas_udf


def butter_sos(low: float, high: float | None, rate: float, corners: int = 4) -> np.ndarray:
    """Digital Butterworth high-pass (``high`` None) or band-pass as second-order
    sections ``[b0, b1, b2, 1, a1, a2]``, designed with pre-warped corners."""
    n = int(corners)
    k = np.arange(1, n + 1)
    proto = np.exp(1j * np.pi * (2 * k + n - 1) / (2 * n))
    fs2 = 2.0 * rate

    def warp(f):
        return fs2 * np.tan(np.pi * f / rate)

    if high is None:
        wo = warp(low)
        poles = wo / proto
        zeros = np.zeros(n, dtype=complex)
        gain = np.real(1.0 / np.prod(-proto))
    else:
        w1, w2 = warp(low), warp(high)
        bw, wo = w2 - w1, np.sqrt(w1 * w2)
        plp = proto * bw / 2
        root = np.sqrt(plp * plp - wo * wo)
        poles = np.concatenate([plp + root, plp - root])
        zeros = np.zeros(n, dtype=complex)
        gain = bw ** n
    zd = (fs2 + zeros) / (fs2 - zeros)
    pd_ = (fs2 + poles) / (fs2 - poles)
    extra = len(pd_) - len(zd)
    zd = np.concatenate([zd, -np.ones(extra)])
    gain = gain * np.real(np.prod(fs2 - zeros) / np.prod(fs2 - poles))
    zs = sorted(zd, key=lambda z: np.real(z))
    ps = sorted([p for p in pd_ if np.imag(p) >= 0], key=lambda p: -abs(p))
    sections = []
    zi = 0
    for p in ps:
        if abs(np.imag(p)) > 1e-12:
            a = np.real(np.poly([p, np.conj(p)]))
            zpair = [zs[zi], zs[-1 - zi]] if high is not None else [zs[zi], zs[zi + 1]]
            zi += 1 if high is not None else 2
        else:
            a = np.real(np.poly([p, 0.0]))
            zpair = [zs[zi], 0.0]
            zi += 1
        b = np.real(np.poly(zpair))
        sections.append(np.concatenate([b, a]))
    sos = np.array(sections)
    sos[0, :3] *= gain
    return sos


FILTER_BLOCK = 32


def _block_response(section: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """What ``n`` samples and the state before them add to the filtered samples and to the state after them."""
    b0, b1, b2, _, a1, a2 = section
    step = np.array([[-a1, 1.0], [-a2, 0.0]])
    powers = [np.eye(2)]
    for _ in range(n):
        powers.append(step @ powers[-1])
    enter = np.array([b1 - a1 * b0, b2 - a2 * b0])
    impulse = np.array([b0, *((p @ enter)[0] for p in powers[:n - 1])])
    lag = np.arange(n)[None, :] - np.arange(n)[:, None]
    return (np.where(lag >= 0, impulse[lag], 0.0), np.array([p[0] for p in powers[:n]]).T,
            np.array([p @ enter for p in powers[n - 1::-1]]), powers[n].T)


def sosfilt_batch(sos: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Apply second-order sections along axis 1 to every row of ``x`` at once.

    Each section filters blocks of samples by matrix products; only the two
    state values of a row pass from block to block. From its first NaN on, a
    row is NaN."""
    rows, n = x.shape
    lost = np.logical_or.accumulate(~np.isfinite(x), axis=1)
    blocks = -(-n // FILTER_BLOCK)
    y = np.zeros((rows, blocks * FILTER_BLOCK))
    y[:, :n] = np.where(lost, 0.0, x)
    y = y.reshape(rows, blocks, FILTER_BLOCK)
    for section in sos:
        forced, free, enter, carry = _block_response(section, FILTER_BLOCK)
        state = np.zeros((blocks + 1, rows, 2))
        state[1:] = (y @ enter).transpose(1, 0, 2)
        for k in range(1, blocks):
            state[k] += state[k - 1] @ carry
        y = y @ forced
        y += state[:blocks].transpose(1, 0, 2) @ free
    y = y.reshape(rows, -1)[:, :n]
    y[lost] = np.nan
    return y


def _filter_series(samples: pd.Series, rates: pd.Series, low: float, high: float | None, corners: int,
                   zerophase: bool) -> list:
    out = [None] * len(samples)
    groups: dict = {}
    for i, (a, r) in enumerate(zip(samples, rates)):
        if a is not None and r is not None and len(a) > 0:
            groups.setdefault((float(r), len(a)), []).append(i)
    for (rate, n), idx in groups.items():
        sos = butter_sos(low, high, rate, corners)
        x = np.vstack([np.asarray(samples.iloc[i], dtype=float) for i in idx])
        y = sosfilt_batch(sos, x)
        if zerophase:
            y = sosfilt_batch(sos, y[:, ::-1])[:, ::-1]
        for k, i in enumerate(idx):
            out[i] = y[k]
    return out


@lazy_pandas_udf("array<double>")
def _filter_udf(samples: pd.Series, rate: pd.Series, low: pd.Series, high: pd.Series, corners: pd.Series,
                zerophase: pd.Series) -> pd.Series:
    hi = None if pd.isna(high.iloc[0]) else float(high.iloc[0])
    return pd.Series(_filter_series(samples, rate, float(low.iloc[0]), hi, int(corners.iloc[0]),
                                    bool(zerophase.iloc[0])))


def bandpass(samples: Column, rate: Column, low: float, high: float | None = None, corners: int = 4,
             zerophase: bool = False) -> Column:
    """Butterworth high-pass at ``low`` Hz, or band-pass ``low``-``high`` Hz, causal by
    default. Traces of equal rate and length in a batch are filtered together."""
    return _filter_udf(samples, rate, F.lit(float(low)), F.lit(None if high is None else float(high)).cast("double"),
                       F.lit(int(corners)), F.lit(bool(zerophase)))


OUTPUT_POWER = {"displacement": -1, "velocity": 0, "acceleration": 1}


def _remove_one(x, rate, calib, motion, resonance, damping, output, water_level_db):
    if x is None or len(x) == 0:
        return None
    y = np.asarray(x, dtype=float) * float(calib if calib is not None else 1.0)
    if np.isnan(y).any():
        return None
    n = len(y)
    nfft = 1 << int(np.ceil(np.log2(2 * n)))
    spec = np.fft.rfft(y, nfft)
    w = 2 * np.pi * np.fft.rfftfreq(nfft, 1.0 / rate)
    s = 1j * w
    native = 1 if motion == "acceleration" else 0
    if motion == "velocity" and resonance is not None and not pd.isna(resonance):
        w0 = 2 * np.pi * float(resonance)
        h = float(damping) if damping is not None and not pd.isna(damping) else 0.7
        resp = s * s / (s * s + 2 * h * w0 * s + w0 * w0)
        level = np.abs(resp).max() * 10 ** (-water_level_db / 20.0)
        mag = np.abs(resp)
        resp = np.where(mag < level, resp * level / np.maximum(mag, 1e-300), resp)
        resp[0] = 1.0 if mag[0] == 0 else resp[0]
        spec = spec / resp
        spec[0] = 0.0
    power = OUTPUT_POWER[output] - native
    if power != 0:
        factor = np.zeros_like(s)
        factor[w > 0] = s[w > 0] ** power
        spec = spec * factor
    return np.fft.irfft(spec, nfft)[:n]


@lazy_pandas_udf("array<double>")
def _response_udf(samples: pd.Series, rate: pd.Series, calib: pd.Series, motion: pd.Series,
                  resonance: pd.Series, damping: pd.Series, output: pd.Series, wl: pd.Series) -> pd.Series:
    return pd.Series([_remove_one(*args) for args in zip(samples, rate, calib, motion, resonance, damping,
                                                         output, wl)])


def remove_response(samples: Column, rate: Column, calib: Column, motion: Column, resonance: Column,
                    damping: Column, output: str = "velocity", water_level_db: float = 60.0) -> Column:
    """Ground acceleration, velocity or displacement from counts.

    Samples times ``calib`` are in the sensor's native motion; a velocity sensor
    with a resonance is modelled as a damped oscillator ``s^2 / (s^2 + 2 h w0 s +
    w0^2)`` and divided out with a water level; integration and differentiation
    are done in the frequency domain. Traces with NaN give null.
    """
    if output not in OUTPUT_POWER:
        raise ValueError("output must be acceleration, velocity or displacement")
    return _response_udf(samples, rate, calib, motion, resonance, damping, F.lit(output),
                         F.lit(float(water_level_db)))

"""Time conversions used across the catalog, export and alert jobs.

All timestamps are UTC instants in a UTC session. Epoch nanoseconds are integer
arithmetic on microseconds, so a round trip is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from minequake import SITE_TZ


def to_epoch_ns(ts: Column) -> Column:
    """Nanoseconds since 1970 UTC (microsecond precision times 1000)."""
    return F.unix_micros(ts) * F.lit(1000)


def from_epoch_ns(ns: Column) -> Column:
    """UTC timestamp from epoch nanoseconds; sub-microsecond digits are floored."""
    return F.timestamp_micros(F.call_function("div", ns - F.pmod(ns, F.lit(1000)), F.lit(1000)))


def to_local(ts: Column, tz: str = SITE_TZ) -> Column:
    """Wall-clock time at the site for a UTC instant."""
    return F.from_utc_timestamp(ts, tz)


def from_local(ts: Column, tz: str = SITE_TZ) -> Column:
    """UTC instant of a site wall-clock time."""
    return F.to_utc_timestamp(ts, tz)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed difference in seconds, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def add_seconds(ts: Column, seconds) -> Column:
    """Shift a timestamp by a (fractional) number of seconds, rounded to the microsecond."""
    sec = seconds if isinstance(seconds, Column) else F.lit(float(seconds))
    return F.timestamp_micros(F.unix_micros(ts) + F.round(sec * F.lit(1e6)).cast("bigint"))


def look_back(as_of: Column, amount: int, unit: str) -> Column:
    """Calendar subtraction of ``amount`` hours, days, weeks, months or years.

    Months and years keep the day of the month, clamped to the month end.
    """
    unit = unit.lower()
    amount = int(amount)
    if unit == "h":
        return as_of - F.expr(f"make_dt_interval(0, {amount}, 0, 0)")
    if unit == "d":
        return as_of - F.expr(f"make_dt_interval({amount}, 0, 0, 0)")
    if unit == "w":
        return as_of - F.expr(f"make_dt_interval({7 * amount}, 0, 0, 0)")
    if unit == "m":
        return as_of - F.expr(f"make_ym_interval(0, {amount})")
    if unit == "y":
        return as_of - F.expr(f"make_ym_interval({amount}, 0)")
    raise ValueError(f"unit must be one of h, d, w, m, y, not {unit!r}")


def iso_millis(ts: Column, zulu: bool = True) -> Column:
    """ISO 8601 text truncated to milliseconds, optionally ending in ``Z``."""
    text = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS")
    return F.concat(text, F.lit("Z")) if zulu else text


def iso_micros(ts: Column) -> Column:
    """ISO 8601 text with microseconds and ``Z``."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z"))


def sample_time(start: Column, index: Column, rate: Column) -> Column:
    """Time of sample ``index`` of a trace starting at ``start`` sampled at ``rate`` Hz.

    Computed from the start each time (never accumulated) and rounded half up
    to the microsecond, because a 6 kHz period is not a whole microsecond.
    """
    offset = F.floor(index.cast("double") * F.lit(1e6) / rate + F.lit(0.5)).cast("bigint")
    return F.timestamp_micros(F.unix_micros(start) + offset)

"""Text keys and formats of the production log, blast log and alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shift_id(key: Column) -> Column:
    """Shift id: the date part of a ``yyyyMMddP1``/``P2`` key plus ``DS`` or ``NS``."""
    head = F.substring(key, 1, 8)
    tail = F.substring(key, -2, 2)
    return (F.when(tail == "P1", F.concat(head, F.lit("DS")))
            .when(tail == "P2", F.concat(head, F.lit("NS"))))


def blast_id(time: Column, heading: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f]/heading``; the fraction appears only when non-zero,
    without trailing zeros."""
    micros = F.pmod(F.unix_micros(time), F.lit(1_000_000))
    frac = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    stamp = F.date_format(time, "yyyy-MM-dd HH:mm:ss")
    stamp = F.when(micros != 0, F.concat(stamp, F.lit("."), frac)).otherwise(stamp)
    return F.concat(stamp, F.lit("/"), heading)


def _parts(name: Column):
    compact = F.regexp_replace(name, "[-_]", "")
    parts = F.split(name, "-")
    base = F.concat(F.substring(compact, 1, 4), F.lit("-"), F.substring(compact, 5, 4))
    p2 = F.get(parts, 2)
    p3 = F.get(parts, 3)
    q = F.when(F.instr(p2, "_") > 0, F.lit("____")).otherwise(p2)
    return compact, base, p2, p3, q


def log_heading_keys(name: Column) -> Column:
    """Short and exact join keys of a production-log heading name.

    With ``c`` the name without ``-`` and ``_`` and ``p`` its ``-`` parts:
    longer than 8 characters gives ``base-q`` and ``base-q-p3``; otherwise both
    keys are ``base-p2``. A key whose part is missing falls back to ``base``.
    Returns ``struct(short_key, exact_key)``.
    """
    compact, base, p2, p3, q = _parts(name)
    long_name = F.length(compact) > 8
    short = F.when(p2.isNull(), base).when(long_name, F.concat_ws("-", base, q)) \
        .otherwise(F.concat_ws("-", base, p2))
    exact = F.when(p2.isNull(), base) \
        .when(long_name, F.when(p3.isNull(), base).otherwise(F.concat_ws("-", base, q, p3))) \
        .otherwise(F.concat_ws("-", base, p2))
    return F.struct(short.alias("short_key"), exact.alias("exact_key"))


SURVEY_PREFIX = "N1-"
"""Prefix the excavation survey puts before heading names."""


def survey_heading_keys(name: Column, prefix: str = SURVEY_PREFIX) -> Column:
    """The same keys from a prefixed survey heading name.

    The prefix is removed first; a name without it, or without a needed part,
    keeps the raw name as the key. Eight characters give ``base``; fewer give
    the first four.
    """
    has_prefix = name.startswith(prefix)
    stripped = F.substring(name, len(prefix) + 1, 1 << 20)
    compact, base, p2, p3, q = _parts(stripped)
    n = F.length(compact)
    short_long = F.concat_ws("-", base, q)
    ok = has_prefix & p2.isNotNull()
    short = (F.when(~ok | has_prefix.isNull(), name)
             .when(n > 8, short_long)
             .when(n == 8, base)
             .otherwise(F.substring(compact, 1, 4)))
    exact = (F.when(~ok | has_prefix.isNull(), name)
             .when(n > 8, F.when(p3.isNull(), name).otherwise(F.concat_ws("-", short_long, p3)))
             .when(n == 8, base)
             .otherwise(F.substring(compact, 1, 4)))
    return F.struct(short.alias("short_key"), exact.alias("exact_key"))


def fixed2(x: Column) -> Column:
    """Two-decimal text of a number; null stays null."""
    return F.when(x.isNotNull(), F.format_string("%.2f", x))


def event_link(base: str, event_id: Column) -> Column:
    """Link to an event page with the id percent-encoded (space as ``%20``)."""
    encoded = F.url_encode(event_id)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    encoded = F.replace(encoded, F.lit("%7E"), F.lit("~"))
    return F.concat(F.lit(base.rstrip("/") + "/"), encoded)


def parse_request(text: Column, now: Column | None = None) -> Column:
    """``struct(start, end, sensor)`` from request text ``"start, end, sensor"``;
    a blank end means ``now`` (the current time by default) and unparsable times
    are null."""
    parts = F.split(text, ",")

    def part(i):
        return F.trim(F.try_element_at(parts, F.lit(i)))

    end_text = part(2)
    now = F.current_timestamp() if now is None else now
    end = F.when(F.coalesce(end_text, F.lit("")) == "", now).otherwise(F.try_to_timestamp(end_text))
    sensor = part(3)
    return F.struct(F.try_to_timestamp(part(1)).alias("start"), end.alias("end"),
                    F.when(sensor != "", sensor).alias("sensor"))

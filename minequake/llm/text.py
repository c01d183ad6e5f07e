"""Text columns as NumPy arrays inside Arrow tasks.

Tasks see a column of texts as one UTF-8 buffer with row offsets, cut into slices
of about a megabyte, so memory does not depend on Spark's batch size. Tokens are
runs of bytes of one class and are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def classes(words: bool = True) -> np.ndarray:
    """Byte classes: 0 separates tokens, 1 is a letter, digit or non-ASCII byte and,
    unless only ``words`` count, 2 is a printable sign."""
    out = np.zeros(256, np.uint8)
    out[0x80:] = 1
    for first, last in ("09", "AZ", "az"):
        out[ord(first):ord(last) + 1] = 1
    if not words:
        out[0x21:0x7F][out[0x21:0x7F] == 0] = 2
    return out


WORDS, SIGNS = classes(), classes(words=False)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def extended(df: DataFrame, ddl: str) -> StructType:
    """The schema of ``df`` followed by the columns of ``ddl``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(ddl).fields])


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text; a longer text is alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each row; null reads as the empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if lower:
        column = pc.utf8_lower(column)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _powers(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps)
    return _POWERS


def spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every token, and the index of each row's first token (one more at the end)."""
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = table[data]
    edge = kind[1:] != kind[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    inside = kind[1:][edges] > 0
    starts = edges[inside]
    ends = np.append(edges[1:], len(data))[inside]
    return starts, ends, np.searchsorted(starts, offsets)


def tokens(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token, and the index of each row's first token (one more at the end)."""
    starts, ends, first = spans(data, offsets, table)
    power, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), first


def rows_of(first: np.ndarray) -> np.ndarray:
    """The row of every item, from the index of each row's first item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def shingles(words: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every row's runs of ``k`` words and the index of each row's first one.

    A row of fewer than ``k`` words has one shingle, of all its words; a row without words has none.
    """
    n = np.diff(first)
    counts = np.where(n >= k, n - k + 1, np.minimum(n, 1))
    out_first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(out_first[-1]) + np.repeat(first[:-1] - out_first[:-1], counts)
    left = np.repeat(np.minimum(n, k), counts)
    h = np.zeros(len(at), np.uint64)
    last = max(len(words) - 1, 0)
    for i in range(k):
        word = words[np.minimum(at + i, last)] if len(words) else h
        h = np.where(i < left, (h + word) * _BASE, h)
    return mix(h), out_first


def label_occurrences(items: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Make repeated items of a row distinct: the second occurrence of an item gets another hash, and so on."""
    keys = mix(items + rows_of(first).astype(np.uint64) * _BASE)
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    at = np.arange(len(keys))
    seen = np.empty(len(keys), np.uint64)
    seen[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(seen > 0, mix(items + seen * _BASE_INVERSE), items)

"""Remove byte strings that an earlier document already has, with merged Burrows-Wheeler transforms.

Every 50-byte window of a text is named by the least hash of its 16-byte strings, so equal windows have
equal names and neighbouring windows mostly share one. Windows that share a name are cut out as one fragment. Shards of
documents tell the bucket of each name which fragments they have. One whose name no other fragment has cannot repeat, and
equal fragments repeat as a whole. Only where different fragments share a name can parts of them repeat: one shard
sends each of these to the bucket within a Burrows-Wheeler transform. A bucket merges its shards' transforms by refining
their interleaving two symbols at a time: after 25 steps, suffixes that lie in one interval have 50 bytes in common.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minequake.llm import text as T

WINDOW, GRAM = 50, 16
SHARD_BYTES, BUCKET_BYTES = 16 << 20, 1 << 19
_BLOCK = 1 << 20
_SORTED, _TOGETHER = 1 << 18, 1 << 16
_PLACE = np.uint64((1 << 24) - 1)
_LAST_ID = np.iinfo(np.int64).max
#: A bucket's answers for a fragment: it repeats nothing, its places are needed, or its bytes are needed too.
_ALONE, _PLACES, _BYTES = 0, 1, 2
#: What a bucket learns of a fragment; here, ``end`` holds the size, which never exceeds two windows.
_FRAGMENT = {"owner": np.int64, "content": np.uint64, "row": np.int32, "start": np.int32, "end": np.uint8}


def fragments(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of windows with one name: first window, count of windows, name, and a hash of the bytes they cover."""
    size = np.diff(offsets)
    inside = np.zeros(len(data) + 1, np.int64)
    long = size >= WINDOW
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - WINDOW + 1, -1)
    inside = np.cumsum(inside)[:-1] > 0
    out = {"start": [], "windows": [], "name": [], "content": []}
    for at in range(0, len(data) - WINDOW + 1, _BLOCK):
        part = data[at:at + _BLOCK + WINDOW - 1]
        power, inverse = T._powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=sums[1:])
        grams = T.mix((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(part) - GRAM + 1])
        least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < WINDOW - GRAM + 1:
            step = min(width, WINDOW - GRAM + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        chosen = (least & _PLACE).astype(np.int64)
        valid = inside[at:at + len(chosen)]
        chosen[~valid] = -1
        edges = np.flatnonzero(np.diff(chosen, prepend=-2))
        count = np.diff(edges, append=len(chosen))
        real = chosen[edges] >= 0
        start, count = edges[real], count[real]
        end = start + count - 1 + WINDOW
        out["start"].append(start + at)
        out["windows"].append(count)
        out["name"].append(grams[chosen[start]])
        out["content"].append(T.mix((sums[end] - sums[start]) * inverse[start]))
    kinds = {"start": np.int64, "windows": np.int64, "name": np.uint64, "content": np.uint64}
    return {k: np.concatenate(v) if v else np.zeros(0, kinds[k]) for k, v in out.items()}


def transform(symbols: np.ndarray, bucket: np.ndarray | None = None) -> np.ndarray:
    """Burrows-Wheeler transform of several strings, each ended by a 0.

    Equal suffixes keep the order of their strings. A string's first symbol is preceded by 0. With ``bucket``, a
    rising number below 65,536 for every symbol, each bucket's strings are transformed apart and follow one another.
    """
    n = len(symbols)
    if not n:
        return symbols
    ends = np.flatnonzero(symbols == 0)
    ends = np.repeat(ends, np.diff(ends, prepend=-1))
    # Six symbols and the bucket fit a key; nothing follows the 0 of a string.
    keys = np.lib.stride_tricks.sliding_window_view(np.append(symbols, np.zeros(7, np.uint8)), 8)
    keys = np.ascontiguousarray(keys).view(">u8").ravel().astype(np.uint64) >> np.uint64(16)
    unused = (8 * np.maximum(6 - (ends - np.arange(n)), 0)).astype(np.uint64)
    keys = keys >> unused << unused
    if bucket is not None:
        keys |= bucket.astype(np.uint64) << np.uint64(48)
    order = np.argsort(keys)
    keys = keys[order]
    tied = keys[1:] == keys[:-1]

    # Only suffixes still tied are sorted on, by the rank of what follows them, or by their place once they have ended.
    slots, members, rank, depth = np.arange(n), order, np.empty(n, np.int64), 6
    while True:
        new = np.append(True, ~tied)[:n]
        rank[members] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        some = np.append(tied, False) | np.append(False, tied)
        if not some.any():
            break
        slots = slots[some]
        members = order[slots]
        following = np.where(ends[members] - members < depth, members, rank[np.minimum(members + depth, n - 1)])
        following += rank[members] * n
        by = np.argsort(following)
        members, following = members[by], following[by]
        order[slots] = members
        tied = following[1:] == following[:-1]
        depth *= 2
    return np.append(np.uint8(0), symbols[:-1])[order]


def merged_repeats(shards: list[np.ndarray], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that an earlier owner has too, from the transforms of ``shards``.

    ``owners`` has a number for every string, shard after shard. Returns the string and the offset of each window for
    which a string with a lower number has an equal window.
    """
    symbols = np.concatenate(shards)
    base, left, ends = 0, [], []
    for shard in shards:
        order = np.argsort(shard, kind="stable")
        to = np.empty(len(shard), np.int64)
        to[order] = np.arange(base, base + len(shard))
        left.append(to)
        ends.append(base + np.arange(np.count_nonzero(shard == 0)))
        base += len(shard)
    left, ends = np.concatenate(left), np.concatenate(ends)

    # Walk every string backwards from its end to learn which suffix is where.
    string, from_end = np.empty(base, np.int64), np.empty(base, np.int64)
    at, who, far = ends, np.arange(len(ends)), 0
    length = np.zeros(len(ends), np.int64)
    while len(at):
        string[at], from_end[at] = who, far
        length[who] = far
        more = symbols[at] > 0
        at, who, far = left[at[more]], who[more], far + 1

    # Refine the interleaving: suffixes sorted by k symbols, extended to the left by two more and dealt by these, are
    # sorted by k + 2. Suffixes that cannot grow to a window or are alone in their interval drop out.
    two = symbols[left].astype(np.uint16) << 8 | symbols
    two[(symbols == 0) | (two < 256)] = 0
    before = left[left]
    order = np.flatnonzero(length[string] - from_end >= WINDOW)
    interval = np.zeros(len(order), np.int64)
    for _ in range(WINDOW // 2):
        pair = two[order]
        dealt = np.argsort(pair, kind="stable")
        pair, interval = pair[dealt], interval[dealt]
        new = np.ones(len(dealt) + 1, bool)
        new[1:-1] = (pair[1:] != pair[:-1]) | (interval[1:] != interval[:-1])
        together = np.flatnonzero(~(new[:-1] & new[1:]))
        interval = np.cumsum(new[:-1])[together]
        order = before[order[dealt[together]]]
    if not len(order):
        return order, order
    owner = owners[string[order]]
    first = np.flatnonzero(np.append(True, interval[1:] != interval[:-1]))
    least = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(order))))
    repeated = order[least < owner]
    return string[repeated], length[string[repeated]] - from_end[repeated]


def _runs(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite overlapping and touching stretches of each row."""
    if not len(row):
        return row, start, end
    order = np.lexsort((end, start, row))
    row, start, end = row[order], start[order], end[order]
    wide = int(end.max()) + 2  # rows lie apart on one axis
    start, end = start + row * wide, np.maximum.accumulate(end + row * wide)
    new = np.append(True, start[1:] > end[:-1])
    last = np.append(np.flatnonzero(new)[1:], len(row)) - 1
    return row[new], start[new] - row[new] * wide, end[last] - row[new] * wide


class _Shard:
    """A shard's documents in a fixed order, and their fragments."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.ids = table.column("doc_id").fill_null(_LAST_ID).to_numpy()
        self.table = table

    def slices(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """First row, bytes and offsets of each slice."""
        at = 0
        for batch in self.table.to_batches():
            for part in T.slices(batch):
                yield at, *T.utf8(part.column("text"))
                at += part.num_rows

    def fragments(self, buckets: int) -> tuple[np.ndarray, ...]:
        """Bucket, name, content, row, start and size of all fragments, and which are the first of their kind.

        They are sorted by bucket, then content; equal ones follow one another in the order of the documents.
        """
        pieces = []
        for at, data, offsets in self.slices():
            found = fragments(data, offsets)
            row = np.searchsorted(offsets, found["start"], "right") - 1
            pieces.append((found["name"], found["content"], (row + at).astype(np.int32),
                           (found["start"] - offsets[row]).astype(np.int32), (found["windows"] + WINDOW - 1).astype(np.uint8)))
        name, content, row, start, size = map(np.concatenate, zip(*pieces))
        order = np.argsort(content, kind="stable")
        bucket = (name[order] % np.uint64(buckets)).astype(np.int64)
        by = np.argsort(bucket, kind="stable")
        bucket, order = bucket[by], order[by]
        name, content = name[order], content[order]
        new = np.append(True, (name[1:] != name[:-1]) | (content[1:] != content[:-1]))[:len(name)]
        return bucket, name, content, row[order], start[order], size[order], new


def _firsts(ranked: np.ndarray) -> np.ndarray:
    """Where each value of a sorted array begins."""
    return np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)])


def _batch(**columns) -> pa.RecordBatch:
    arrays = [pa.array(values, pa.int64()) if name in ("bucket", "shard") else pa.array([x.tobytes() for x in values], pa.binary())
              for name, values in columns.items()]
    return pa.RecordBatch.from_arrays(arrays, list(columns))


def _names(key: tuple[pa.Scalar, ...], table: pa.Table, buckets: int) -> pa.Table:
    """Half the name and the content of the different fragments that a shard has for each bucket."""
    bucket, name, content, *_, new = _Shard(table).fragments(buckets)
    bucket, name, content = bucket[new], (name[new] >> np.uint64(32)).astype(np.uint32), content[new]
    cuts = _firsts(bucket)
    parts = [slice(a, b) for a, b in zip(cuts, np.append(cuts[1:], len(bucket)))]
    return pa.Table.from_batches([_batch(bucket=bucket[cuts].tolist(), shard=[key[0].as_py()] * len(cuts),
                                         names=[name[p] for p in parts], contents=[content[p] for p in parts])])


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A bucket's answer for each fragment of each shard. One shard is asked for the bytes of a fragment."""
    bucket, shards, names, contents = [], [], [], []
    for batch in batches:
        bucket += batch.column("bucket").to_pylist()
        shards += batch.column("shard").to_pylist()
        names += [np.frombuffer(x, np.uint32) for x in batch.column("names").to_pylist()]
        contents += [np.frombuffer(x, np.uint64) for x in batch.column("contents").to_pylist()]
    name, content = np.concatenate(names), np.concatenate(contents)
    order = np.lexsort((content, name))
    name, content = name[order], content[order]
    other_name = np.append(True, name[1:] != name[:-1])
    kind = np.flatnonzero(other_name | np.append(True, content[1:] != content[:-1]))
    copies = np.diff(kind, append=len(name))
    group = np.cumsum(other_name[kind]) - 1
    mixed = np.bincount(group)[group] > 1
    answer = np.repeat(np.where(mixed | (copies > 1), _PLACES, _ALONE).astype(np.uint8), copies)
    # The content picks the shard, so that all shards get a like share.
    answer[(kind + (content[kind] % copies.astype(np.uint64)).astype(np.int64))[mixed]] = _BYTES
    out = np.empty(len(name), np.uint8)
    out[order] = answer
    yield _batch(bucket=bucket, shard=shards, answers=np.split(out, np.cumsum([len(x) for x in names])[:-1]))


def _transforms(documents: pa.Table, replies: pa.Table, buckets: int) -> pa.Table:
    """What each bucket asked of a shard: places of fragments, and the transform of those whose bytes it needs.

    These come first and in the transform's order. Of equal fragments only those of the first document go on; in later
    documents they are repeats already.
    """
    shard = _Shard(documents)
    bucket, _, content, row, start, size, new = shard.fragments(buckets)
    answers = [np.frombuffer(x, np.uint8) for x in replies.sort_by("bucket").column("answers").to_pylist()]
    kind = np.cumsum(new) - 1
    answer = np.concatenate(answers)[kind] if answers else np.zeros(0, np.uint8)
    later = shard.ids[row] > shard.ids[row[np.flatnonzero(new)[kind]]]
    done = _runs(*(x[later].astype(np.int64) for x in (row, start)), start[later].astype(np.int64) + size[later])

    out = {"bucket": [int(shard.ids[0]) % buckets], "shard": [documents.column("shard")[0].as_py()],
           "symbols": [np.zeros(0, np.uint8)], "owner": [np.zeros(0, np.int64)],
           "content": [np.zeros(0, np.uint64)], "row": [done[0]], "start": [done[1]], "end": [done[2]]}
    turned = new & (answer == _BYTES)
    order = np.flatnonzero((answer > _ALONE) & ~later)
    order = order[np.argsort(2 * bucket[order] + ~turned[order], kind="stable")]
    bucket, content, row, start, size, turned = (x[order] for x in (bucket, content, row, start, size, turned))

    # Copy the fragments' bytes slice by slice, each followed by a 0; UTF-8 never uses the highest byte value.
    ends = np.append(0, np.cumsum(np.where(turned, size.astype(np.int64) + 1, 0)))
    symbols = np.zeros(ends[-1], np.uint8)
    by_row = np.flatnonzero(turned)
    by_row = by_row[np.argsort(row[by_row], kind="stable")]
    for at, data, offsets in shard.slices():
        a, b = np.searchsorted(row[by_row], [at, at + len(offsets) - 1])
        some = by_row[a:b]
        lengths = size[some].astype(np.int64)
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        symbols[np.repeat(ends[some], lengths) + within] = data[np.repeat(offsets[row[some] - at] + start[some], lengths) + within] + 1
    firsts = _firsts(bucket)
    stops = np.append(firsts[1:], len(bucket))[:len(firsts)]
    at = 0
    while at < len(firsts):  # as many buckets at once as fit some symbols
        to = max(at + 1, int(np.searchsorted(ends[stops], ends[firsts[at]] + _SORTED, "right")))
        to = min(to, at + _TOGETHER)  # some buckets need no bytes
        parts = ends[stops[at:to]] - ends[firsts[at:to]]
        whole = transform(symbols[ends[firsts[at]]:ends[stops[to - 1]]], np.repeat(np.arange(to - at), parts))
        out["symbols"] += np.split(whole, np.cumsum(parts)[:-1])
        for i, j in zip(firsts[at:to], stops[at:to]):
            out["bucket"].append(int(bucket[i]))
            out["shard"].append(out["shard"][0])
            out["owner"].append(shard.ids[row[i:j]])
            for column, values in (("content", content), ("row", row), ("start", start), ("end", size)):
                out[column].append(values[i:j])
        at = to
    return pa.Table.from_batches([_batch(**out)])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a bucket's transforms and return the repeated stretches by shard.

    A fragment that an earlier document has with equal content is a repeat as a whole. In the first document that has
    it, those windows are repeats that a different fragment of an earlier document has.
    """
    transforms, columns = [], []
    for batch in batches:
        for r in batch.to_pylist():
            if r["owner"]:
                transforms.append(np.frombuffer(r["symbols"], np.uint8))
                own = [np.frombuffer(r[k], kind) for k, kind in _FRAGMENT.items()]
                turned = np.arange(len(own[0])) < np.count_nonzero(transforms[-1] == 0)
                columns.append([np.full(len(own[0]), r["shard"]), turned, *own])
            elif r["row"]:
                yield _batch(**{k: [np.frombuffer(r[k], np.int64)] if k != "shard" else [r[k]]
                                for k in ("shard", "row", "start", "end")})
    if not transforms:
        return
    shard, turned, owner, content, row, start, size = (np.concatenate(c) for c in zip(*columns))
    row, start, size = row.astype(np.int64), start.astype(np.int64), size.astype(np.int64)
    order = np.lexsort((owner, content))
    firsts = _firsts(content[order])
    kind = np.empty(len(order), np.int64)
    kind[order] = np.repeat(np.arange(len(firsts)), np.diff(firsts, append=len(order)))
    least = owner[order[firsts]]
    whole = owner > least[kind]
    string, offset = merged_repeats(transforms, least[kind[turned]])
    # The windows found count for every place that the first document has the fragment in.
    string = kind[turned][string]
    places = order[~whole[order]]
    begin, end = (np.searchsorted(kind[places], string, side) for side in ("left", "right"))
    count = end - begin
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    place, offset = places[np.repeat(begin, count) + within], np.repeat(offset, count)
    place, offset = np.append(place, np.flatnonzero(whole)), np.append(offset, np.zeros(whole.sum(), np.int64))
    length = np.where(whole, size, WINDOW)[place]
    for one in np.unique(shard[place]):
        of = shard[place] == one
        first = start[place[of]] + offset[of]
        row_, start_, end_ = _runs(row[place[of]], first, first + length[of])
        yield _batch(shard=[int(one)], row=[row_], start=[start_], end=[end_])


def _cut(documents: pa.Table, repeats: pa.Table) -> pa.Table:
    """Sizes and the hash of what is left of each document of a shard."""
    shard = _Shard(documents)
    stretches = [[np.frombuffer(x, np.int64) for x in repeats.column(c).to_pylist()] for c in ("row", "start", "end")]
    stretches = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in stretches]
    row, start, end = _runs(*stretches)
    sizes, digests = [], []
    for at, data, offsets in shard.slices():
        for i in range(len(offsets) - 1):
            a, b = np.searchsorted(row, [at + i, at + i + 1])
            whole, left, done = data[offsets[i]:offsets[i + 1]], hashlib.sha256(), 0
            for x, y in zip(start[a:b].tolist(), end[a:b].tolist()):
                left.update(whole[done:x])
                done = y
            left.update(whole[done:])
            sizes.append(len(whole))
            digests.append(left.hexdigest())
    count = np.bincount(row, minlength=len(sizes))
    removed = np.bincount(row, end - start, len(sizes)).astype(np.int64)
    return pa.table([shard.table.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed), pa.array(count),
                     pa.array(digests)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each row of ``docs`` (``doc_id``, ``text``) without strings that earlier documents have.

    A byte goes if a 50-byte string that covers it also starts in a document with a smaller ``doc_id``. Texts are whole
    and in UTF-8; null reads as empty. All strings are judged on the input, not on what is left of it. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept_sha256`` (hex hash of the other bytes joined). Rows
    that repeat a ``doc_id`` do not remove each other's strings; a null ``doc_id`` counts as the largest.

    Shards hold about ``SHARD_BYTES`` of text and buckets what some ``BUCKET_BYTES`` of text have in common, so
    more documents make more groups, not larger ones.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, buckets = max(1, math.ceil(size / SHARD_BYTES)), max(1, math.ceil(size / BUCKET_BYTES))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("long").alias("shard"))
    by_shard = docs.groupBy("shard")

    def names(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _names(key, table, buckets)

    def transforms(documents: pa.Table, replies: pa.Table) -> pa.Table:
        return _transforms(documents, replies, buckets)

    answers = (by_shard.applyInArrow(names, "bucket long, shard long, names binary, contents binary")
               .groupBy("bucket").applyInArrow(_answers, "bucket long, shard long, answers binary"))
    repeats = (by_shard.cogroup(answers.groupBy("shard"))
               .applyInArrow(transforms, "bucket long, shard long, symbols binary, owner binary, content binary, row binary, start binary, end binary")
               .groupBy("bucket").applyInArrow(_merge, "shard long, row binary, start binary, end binary"))
    return by_shard.cogroup(repeats.groupBy("shard")).applyInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")

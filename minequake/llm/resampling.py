"""Draw the documents most like a target set, by importance resampling on hashed word n-grams.

Words and pairs of neighbouring words are counted in a fixed number of buckets, over all documents and over all
target texts. A bucket's gain is the logarithm of how much likelier it is in the target; a document's weight is
the mean gain of its n-grams. Gumbel noise from a hash of the id turns the best scores into a weighted
draw without replacement that every run repeats.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minequake.llm import text as T
from minequake.llm.radix import radix_ranks
from minequake.session import written

BUCKETS = 10000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LONG_WORD = 64


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def extend_crc(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each row's earlier bytes, whose CRC-32 is ``crc``, followed by ``data[start:end]``."""
    sizes = ends - starts
    state = ~crc
    live = np.flatnonzero((sizes > 0) & (sizes <= _LONG_WORD))
    at = 0
    while len(live):
        now = state[live]
        state[live] = _CRC[(now ^ data[starts[live] + at]) & 0xFF] ^ (now >> 8)
        at += 1
        live = live[sizes[live] > at]
    out = ~state
    for i in np.flatnonzero(sizes > _LONG_WORD):
        out[i] = zlib.crc32(data[starts[i]:ends[i]], int(crc[i]))
    return out


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and row of every word and every pair of neighbouring words, and the number of words of each row."""
    data, offsets = T.utf8(texts)
    data = _LOWER[data]
    starts, ends, first = T.spans(data, offsets, T.WORDS)
    row = T.rows_of(first)
    words = extend_crc(np.zeros(len(starts), np.uint32), data, starts, ends)
    space = ~words[:-1]
    space = ~(_CRC[(space ^ 0x20) & 0xFF] ^ (space >> 8))
    same = row[:-1] == row[1:]
    pairs = extend_crc(space[same], data, starts[1:][same], ends[1:][same])
    return (np.concatenate([words, pairs]) % BUCKETS).astype(np.int64), np.concatenate([row, row[:-1][same]]), np.diff(first)


def ngram_counts(texts: DataFrame) -> list[int]:
    """N-grams of all texts by bucket; tasks send one row per bucket, whatever the number of texts."""
    def gather(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in T.slices(batch):
                counts += np.bincount(ngram_buckets(part.column("text"))[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "n"])

    counts = texts.select("text").mapInArrow(gather, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = dict(map(tuple, counts.collect()))
    return [found.get(b, 0) for b in range(BUCKETS)]


def target_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """For each bucket, 1000 times the logarithm of its share in ``target`` over that in ``docs``, rounded down."""
    raw, good = ngram_counts(docs), ngram_counts(target)
    all_raw, all_good = sum(raw) + BUCKETS, sum(good) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_raw / ((s + 1) * all_good))) for s, t in zip(raw, good)])


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id`` with the number of words and n-grams of each whole text, and ``weight``, its mean gain rounded
    down. Null reads as the empty text; texts without words weigh 0."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches):
        for batch in batches:
            for part in T.slices(batch):
                bucket, row, words = ngram_buckets(part.column("text"))
                n = np.bincount(row, minlength=part.num_rows)
                total = np.bincount(row, shared.value[bucket], part.num_rows).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                    ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, fewest_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the ``docs`` that have at least ``fewest_words`` words, favouring those like ``target``.

    Returns every row's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``: from 1 for the highest score,
    ties to the smaller id, null for rows that are not drawn. Rows without an id share one score and stand last among
    equals; repeated rows are ranked one after the other. Other columns are not read. An empty table gives an empty result.
    """
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                                 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = written(weigh(docs, target_gains(docs, target)).withColumn("score", F.col("weight") + noise), "resampling")
    long_enough = F.col("n_words") >= fewest_words
    drawn = scored.where(long_enough).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = radix_ranks(scored.where(long_enough).select(*columns), [("score", True), ("doc_id", False)])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank")))

"""Quality rules for texts: plain counts, and a likelihood ratio of hashed n-grams.

Two multinomials over hashed tokens and token pairs are counted, one from texts that are trusted and one from the
whole corpus. A text's score is the mean logarithm of their ratio over its n-grams, so long and short texts
compare; texts below a fixed score go. No row is drawn by chance: equal texts always get equal verdicts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minequake.llm import text as T

BUCKETS = 1 << 14
WINDOW = 5
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _table(outside: bytes) -> np.ndarray:
    table = np.ones(256, np.uint8)
    table[list(outside)] = 0
    return table


_SPACED = _table(b" \t\n\v\f\r")
_LINES = _table(b"\n")
_SYMBOLS = 1 - _table(b"#*$%&|<>")


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each row's offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _occurrences(items: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item whether its row has it earlier, and how often the row has it."""
    keys = T.mix(items + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, group, sizes = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return first[group] != np.arange(len(keys)), sizes[group]


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The plain counts of every text, from the UTF-8 bytes of all texts and the offset of each."""
    rows = len(offsets) - 1
    words, first = T.tokens(data, offsets, _SPACED)
    word_row = T.rows_of(first)
    starts = np.flatnonzero(word_row[:1 - WINDOW] == word_row[WINDOW - 1:]) if len(words) >= WINDOW else np.zeros(0, np.int64)
    windows = np.zeros(len(starts), np.uint64)
    for i in range(WINDOW):
        windows = T.mix(windows + words[starts + i])
    again = starts[_occurrences(windows, word_row[starts])[1] > 1]
    repeated = np.zeros(len(words), bool)
    for i in range(WINDOW):
        repeated[again + i] = True

    lines, first_line = T.tokens(data, offsets, _LINES)
    line_starts, line_ends, _ = T.spans(data, offsets, _LINES)
    filled = np.concatenate([[0], np.cumsum(_SPACED[data], dtype=np.int64)])
    filled = filled[line_ends] > filled[line_starts]
    line_row = T.rows_of(first_line)
    later, _ = _occurrences(lines, line_row)
    return {
        "n_words": np.diff(first),
        "word_chars": _per_row((_SPACED[data] > 0) & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _per_row(_SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_row[later & filled], minlength=rows),
        "n_repeat_words": np.bincount(word_row[repeated], minlength=rows),
    }


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every token and of every pair of neighbouring tokens."""
    tokens, first = T.tokens(data, offsets, T.SIGNS)
    row = T.rows_of(first)
    same = row[:-1] == row[1:]
    pairs = T.mix(tokens[:-1] * np.uint64(3) + tokens[1:])[same]
    return (np.concatenate([tokens, pairs]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([row, row[:-1][same]])


def _ngram_counts(docs: DataFrame) -> np.ndarray:
    """N-grams of all texts by bucket; tasks send one row per bucket, whatever the number of texts."""
    def gather(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in T.slices(batch):
                counts += np.bincount(_features(*T.utf8(part.column("text")))[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "n"])

    out = np.zeros(BUCKETS)
    for row in docs.select("text").mapInArrow(gather, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def trusted_texts(docs: DataFrame, ids: DataFrame, most: int = 20000) -> DataFrame:
    """The ``docs`` with an id in ``ids`` (``doc_id``), or those with ``most`` of the ids, picked by a hash.

    That many texts fill the buckets; with more, the labelled part of a large corpus would have to be moved to its labels.
    """
    draw = F.xxhash64(F.lit(1), "doc_id").bitwiseAND(F.lit((1 << 30) - 1))
    ids = ids.where("doc_id is not null").select("doc_id", draw.alias("draw")).distinct()
    share = min(1.0, most / max(ids.count(), 1))
    picked = ids.where(F.col("draw") <= share * (1 << 30)).orderBy("draw", "doc_id").limit(most)
    return docs.join(F.broadcast(picked.select("doc_id")), "doc_id", "left_semi")


def learn_gains(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """How much likelier each n-gram bucket is in ``trusted`` texts than in all ``docs``, as a natural logarithm.

    Without a trusted n-gram nothing can be told, and all gains are zero.
    """
    raw, good = _ngram_counts(docs), _ngram_counts(trusted)
    if not good.any():
        return np.zeros(BUCKETS)
    return np.log((good + 1) / (good.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))


def apply_rules(docs: DataFrame, gains: np.ndarray, least_score: float = -0.2, fewest_words: int = 10,
                most_repeated: int = 20) -> DataFrame:
    """Add the counts of every whole ``text``, ``score``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``fewest_words`` words and those with more than ``most_repeated`` per
    cent of their words in a run of five words that the text has twice. Other texts are ``kept`` if their score
    is at least ``least_score``. Null reads as the empty text, whose score is 0. Columns with the names of new ones
    are replaced; all others, and repeated rows, stay.
    """
    docs = docs.drop(*_COUNTS, "score", "base_failed", "kept")
    names = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def judge(batches):
        for batch in batches:
            for part in T.slices(batch):
                data, offsets = T.utf8(part.column("text"))
                counts = text_counts(data, offsets)
                bucket, row = _features(data, offsets)
                n = np.bincount(row, minlength=part.num_rows)
                score = np.bincount(row, shared.value[bucket], part.num_rows) / np.maximum(n, 1)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names), *(pa.array(counts[c], pa.int64()) for c in _COUNTS), pa.array(score)],
                    [*names, *_COUNTS, "score"])

    counted = docs.mapInArrow(judge, T.extended(docs, ", ".join(f"{c} long" for c in _COUNTS) + ", score double"))
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= least_score))

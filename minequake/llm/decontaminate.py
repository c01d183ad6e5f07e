"""Find passages of test items in training documents, also edited ones.

All runs of three words of a test item are its seeds: where a document holds one, the words around it
are aligned with the item (Smith-Waterman: local alignment with gaps), and the score tells how
much of the item is there. Documents are read in place and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minequake.llm import text as T

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1
ITEM_BYTES = 16 << 20
_CELLS = 1 << 18


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each row of ``items`` with its row of ``passages``, and the place in the
    passage where it ends. Words are 64-bit hashes; 0 pads items and 1 pads passages."""
    n, width = passages.shape
    slope = np.arange(width, dtype=np.int32) * -GAP
    above = np.zeros((n, width), np.int32)
    best, place = np.zeros(n, np.int32), np.zeros(n, np.int64)
    rows = np.arange(n)
    for word in items.T:
        step = np.where(passages == word[:, None], MATCH, MISMATCH).astype(np.int32)
        step[:, 1:] += above[:, :-1]
        np.maximum(step, above + GAP, out=step)
        np.maximum(step, 0, out=step)
        above = np.maximum.accumulate(step + slope, axis=1) - slope  # gaps within the row
        at = above.argmax(axis=1)
        better = above[rows, at] > best
        best[better], place[better] = above[rows, at][better], at[better]
    return best, place


class ItemBlock:
    """Words of some test items and their three-word runs, sorted for look-up."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids = np.array(ids, np.int64)
        words, first = T.tokens(*T.utf8(pa.array(texts, pa.string()), lower=True))
        self.lengths = np.diff(first)
        self.words = np.zeros((len(ids), int(self.lengths.max(initial=0))), np.uint64)
        row = T.rows_of(first)
        self.words[row, np.arange(len(words)) - first[row]] = words
        grams, first = T.shingles(words, first, SEED_WORDS)
        item = T.rows_of(first)
        offset = np.arange(len(grams)) - first[item]
        order = np.lexsort((offset, item, grams))
        self.grams, self.item, self.offset = grams[order], item[order], offset[order]

    def hits(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of a place in ``grams`` and a seed of the same run of words."""
        low = np.searchsorted(self.grams, grams, "left")
        found = np.flatnonzero(low < len(self.grams))
        found = found[self.grams[low[found]] == grams[found]]
        many = np.searchsorted(self.grams, grams[found], "right") - low[found]
        place = np.repeat(found, many)
        within = np.arange(len(place)) - np.repeat(np.cumsum(many) - many, many)
        return place, np.repeat(low[found], many) + within

    def passages(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, item, score and last word of the best alignment of each row and item that share a seed."""
        grams, gram_first = T.shingles(words, first, SEED_WORDS)
        place, seed = self.hits(grams)
        row = T.rows_of(gram_first)[place]
        item = self.item[seed]
        start = place - gram_first[row] - self.offset[seed]  # where the item would start in the row
        room = self.lengths[item] // 2 + 1
        keys = np.unique(np.stack([row, item, start // room]), axis=1) if len(row) else np.zeros((3, 0), np.int64)
        row, item, start = keys
        room = self.lengths[item] // 2 + 1
        start = start * room - room
        size = self.lengths[item] + 3 * room
        score, last = np.zeros(len(row), np.int32), np.zeros(len(row), np.int64)
        order = np.argsort(self.lengths[item], kind="stable")
        at = 0
        while at < len(order):
            width = int(size[order[min(at + 255, len(order) - 1)]])
            some = order[at:at + max(1, min(256, _CELLS // width))]
            at += len(some)
            width = int(size[some].max())
            spots = start[some, None] + np.arange(width)
            inside = (spots >= 0) & (spots < np.diff(first)[row[some], None]) & (np.arange(width) < size[some, None])
            window = np.where(inside, words[np.where(inside, spots + first[row[some], None], 0)], np.uint64(1))
            score[some], ends = align(self.words[item[some], :self.lengths[item[some]].max()], window)
            last[some] = start[some] + ends
        share = score / (MATCH * np.maximum(self.lengths[item], 1))
        order = np.lexsort((last, -share, item, row))
        row, item, share, last = row[order], item[order], share[order], last[order]
        top = np.ones(len(row), bool)
        top[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1])
        return row[top], item[top], share[top], last[top]


def _item_blocks(items: DataFrame) -> Iterator[Broadcast]:
    """The items in blocks of about ``ITEM_BYTES`` of text, each sent to all tasks."""
    items = items.select("item_id", "text").where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / ITEM_BYTES))
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect()
        rows.sort(key=lambda r: (r["item_id"], r["text"]))
        yield items.sparkSession.sparkContext.broadcast(ItemBlock([r["item_id"] for r in rows], [r["text"] for r in rows]))


def find_test_passages(docs: DataFrame, items: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents that hold a passage of a test item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``,
    ``score`` (the alignment's score over that of the whole item word for word, at least ``least``) and
    ``last_word``, the index of the passage's last word in the document. Words are runs of letters,
    digits and non-ASCII characters in lower case. A passage has at least three words of its item in a row. Null and empty texts
    never match, nor do items with a null id; an item of fewer than three words only matches a document of just these words. Repeated documents and
    items return repeated rows.

    Items are sent to all tasks in blocks of about ``ITEM_BYTES`` of text, each with its own pass over the documents.
    """
    docs = docs.select("doc_id", "text")
    found = None
    for seeded in _item_blocks(items):
        def match(batches, seeded=seeded):
            block = seeded.value
            for batch in batches:
                for part in T.slices(batch):
                    row, item, share, last = block.passages(*T.tokens(*T.utf8(part.column("text"), lower=True)))
                    good = share >= least
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(row[good])), pa.array(block.ids[item[good]]),
                         pa.array(share[good]), pa.array(last[good])], ["doc_id", "item_id", "score", "last_word"])

        matched = docs.mapInArrow(match, "doc_id long, item_id long, score double, last_word long")
        found = matched if found is None else found.unionByName(matched)
    return found


def drop_test_passages(docs: DataFrame, items: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds no passage that ``find_test_passages`` finds. Every row is judged
    by its own text, so ids may be missing or repeated."""
    for seeded in _item_blocks(items):
        def keep(batches, seeded=seeded):
            block = seeded.value
            for batch in batches:
                for part in T.slices(batch):
                    row, _, share, _ = block.passages(*T.tokens(*T.utf8(part.column("text"), lower=True)))
                    clean = np.ones(part.num_rows, bool)
                    clean[row[share >= least]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs

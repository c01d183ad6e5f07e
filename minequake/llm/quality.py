"""Text quality from random-indexing word vectors and a small neural network.

Every token type has a fixed sparse random index vector. A token's word vector is the sum
of the index vectors of its neighbours over the whole corpus, so tokens used alike get
like vectors. A document is the mean and spread of its word vectors; a two-layer network
scores it, and a temperature fitted on held-back rows makes the score a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minequake.llm import text as T

BUCKETS = 1 << 14
DIMENSIONS = 32
PARTS = 16
FEATURES = 2 * DIMENSIONS + 2
_NONZERO = 4


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the nonzero entries of each bucket's index vector."""
    h = T.mix(np.arange(BUCKETS * _NONZERO, dtype=np.uint64) + np.uint64(1)).reshape(BUCKETS, _NONZERO)
    return (h % np.uint64(DIMENSIONS)).astype(np.int64), np.where((h >> np.uint64(40)) & np.uint64(1), 1.0, -1.0)


def _buckets(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    hashes, first = T.tokens(*T.utf8(part.column("text")), T.SIGNS)
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), first


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors of all token buckets from every row's ``text``, each scaled to length one.

    The table's size is fixed: tasks add up their own tables, and the tables are added by
    part, first within groups of tasks, so no step holds more than a few hundred of them.
    """
    def gather(batches):
        places, signs = _index_vectors()
        sums = np.zeros(BUCKETS * DIMENSIONS)
        for batch in batches:
            for part in T.slices(batch):
                words, first = _buckets(part)
                row = T.rows_of(first)
                for gap in (1, 2):
                    a, b = words[:-gap], words[gap:]
                    same = row[:-gap] == row[gap:]
                    a, b = a[same], b[same]
                    for one, other in ((a, b), (b, a)):
                        for i in range(_NONZERO):
                            sums += np.bincount(one * DIMENSIONS + places[other, i], signs[other, i], len(sums))
        task = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(PARTS)), pa.array([task] * PARTS, pa.int64()),
             pa.array([x.tobytes() for x in np.split(sums, PARTS)])], ["part", "task", "sums"])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * DIMENSIONS // PARTS)
        for batch in batches:
            for x in batch.column("sums"):
                total += np.frombuffer(x.as_buffer(), float)
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()]), pa.array([key[1].as_py()]), pa.array([total.tobytes()])],
            ["part", "task", "sums"])

    schema = "part long, task long, sums binary"
    sums = docs.select("text").mapInArrow(gather, schema)
    for groups in (F.floor(F.col("task") / 256), F.lit(0).cast("long")):
        sums = sums.withColumn("task", groups).groupBy("part", "task").applyInArrow(add, schema)
    table = np.zeros((PARTS, BUCKETS * DIMENSIONS // PARTS))
    for row in sums.collect():
        table[row["part"]] = np.frombuffer(row["sums"], float)
    table = table.reshape(BUCKETS, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pool(vectors: np.ndarray, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the word vectors of each row, and how alike neighbours are: the mean
    product of adjacent vectors and the share of equal ones. Zeros for a row without tokens."""
    n = np.diff(first)
    some = n > 0
    out = np.zeros((len(n), FEATURES), np.float32)
    if some.any():
        found = vectors[words]
        starts = first[:-1][some]
        mean = np.add.reduceat(found, starts) / n[some, None]
        square = np.add.reduceat(found * found, starts) / n[some, None]
        alike = np.zeros((len(words), 2), np.float32)
        alike[1:, 0] = np.einsum("ij,ij->i", found[1:], found[:-1])
        alike[1:, 1] = words[1:] == words[:-1]
        alike[starts] = 0
        out[some] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0)),
                               np.add.reduceat(alike, starts) / n[some, None]])
    return out


@dataclass
class Network:
    """Two dense layers over standardised features, and the temperature of the output."""

    shift: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.maximum((x - self.shift) / self.scale @ self.w1 + self.b1, 0)

    def probability(self, x: np.ndarray) -> np.ndarray:
        logit = (self.hidden(x) @ self.w2 + self.b2) / self.temperature
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 7) -> Network:
    """Train by Adam on four fifths of the rows and choose the temperature on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, used = order[:len(y) // 5], order[len(y) // 5:]
    base = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
    net = Network(x[used].mean(axis=0) if len(used) else np.zeros(x.shape[1]),
                  x[used].std(axis=0) + 1e-3 if len(used) else np.ones(x.shape[1]),
                  rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
                  np.zeros(hidden), np.log(base / (1 - base)))
    if len(np.unique(y)) < 2:
        return net
    names = ("w1", "b1", "w2", "b2")
    state = {n: [0.0, 0.0] for n in names}
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // 128)):
            h = net.hidden(x[rows])
            error = (net.probability(x[rows]) - y[rows]) / len(rows)
            back = np.outer(error, net.w2) * (h > 0)
            scaled = (x[rows] - net.shift) / net.scale
            step += 1
            for n, g in zip(names, (scaled.T @ back + 1e-4 * net.w1, back.sum(0), h.T @ error, error.sum())):
                m, v = state[n]
                state[n] = m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
                change = 3e-3 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
                setattr(net, n, getattr(net, n) - change)

    def loss(temperature: float) -> float:
        net.temperature = temperature
        p = np.clip(net.probability(x[held]), 1e-9, 1 - 1e-9)
        return float(-np.mean(y[held] * np.log(p) + (1 - y[held]) * np.log(1 - p)))

    net.temperature = min(np.geomspace(0.25, 8, 41), key=loss) if len(held) else 1.0
    return net


def learn_quality(docs: DataFrame, labelled: DataFrame, max_labels: int = 20000) -> tuple[np.ndarray, Network]:
    """Word vectors from all ``docs`` and a network from ``labelled`` rows of ``doc_id``, ``text`` and
    ``quality`` (0 or 1).

    Word vectors cover the whole corpus; only the network is fitted on a sample, of about and at most
    ``max_labels`` rows picked by a hash of id and text. Rows without a label are left out; without
    two different labels the score is the labels' mean (0.5 without any).
    """
    vectors = learn_word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    labelled = labelled.select("text", F.col("quality").cast("double").alias("quality"),
                               F.xxhash64(F.lit(1), "doc_id", "text").alias("draw")).where("quality is not null")
    share = min(1.0, max_labels / max(labelled.count(), 1))
    part = F.col("draw").bitwiseAND(F.lit((1 << 30) - 1)) / float(1 << 30)

    def features(batches):
        for batch in batches:
            for piece in T.slices(batch):
                pooled = _pool(shared.value, *_buckets(piece))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes() for x in pooled]), piece.column("quality"), piece.column("draw")], ["x", "y", "draw"])

    drawn = labelled.where(part <= share).mapInArrow(features, "x binary, y double, draw long")
    rows = drawn.orderBy(F.col("draw").bitwiseAND(F.lit((1 << 30) - 1)), "draw", "x", "y").limit(max_labels).collect()
    rows.sort(key=lambda r: (r["x"], r["y"]))
    x = np.array([np.frombuffer(r["x"], np.float32) for r in rows], float).reshape(len(rows), FEATURES)
    return vectors, fit_network(x, np.array([r["y"] for r in rows]))


def score_quality(docs: DataFrame, model: tuple[np.ndarray, Network]) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better text) to every row, from its whole ``text`` alone.

    A null text scores like the empty one. A column named ``score`` is replaced; all others, and
    repeated rows, stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")
    names = [f.name for f in docs.schema.fields]

    def predict(batches):
        vectors, net = shared.value
        for batch in batches:
            for part in T.slices(batch):
                score = net.probability(_pool(vectors, *_buckets(part)))
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), pa.array(score)], [*names, "score"])

    return docs.mapInArrow(predict, T.extended(docs, "score double"))

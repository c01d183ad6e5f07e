"""Exact top-k inner products with an impact-ordered index, scored a segment at a time.

Each block of vectors keeps, for every dimension, its values in segments of like impact.
A query takes the segments in falling order of what they can add to a score. After each
few segments the scores so far, plus the most that the rest can add, bound every vector's
true score from above. Work stops once few vectors can still reach the best k, and those
are scored exactly; so the answer never depends on where the index stopped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 14
SEGMENTS = 8


class ImpactIndex:
    """Segments of a block of integer vectors (rows of ``vectors``), by dimension and falling value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, segments: int = SEGMENTS):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        by_value = np.argsort(-self.vectors, axis=0, kind="stable")
        cuts = np.linspace(0, len(ids), segments + 1).astype(int)
        self.members, high, low, self.dimension = [], [], [], []
        for d in range(vectors.shape[1]):
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a < b:
                    rows = by_value[a:b, d]
                    self.members.append((rows, self.vectors[rows, d]))
                    high.append(self.vectors[rows[0], d])
                    low.append(self.vectors[rows[-1], d])
                    self.dimension.append(d)
        self.high, self.low, self.dimension = np.array(high), np.array(low), np.array(self.dimension)

    def search(self, query: np.ndarray, k: int, own_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best vectors not called ``own_id``; ties go to the smaller id."""
        weight = query[self.dimension]
        impact = np.maximum(weight * self.high, weight * self.low)
        order = np.argsort(-impact, kind="stable")
        order = order[impact[order] > 0]
        # What the unseen segments can still add: in each dimension, at most their greatest impact.
        step = np.maximum(impact[order] - self._next_in_dimension(order, impact), 0)
        rest = step.sum() - np.cumsum(step)
        sums = np.zeros(len(self.ids), np.int64)
        others = self.ids != own_id
        check = max(1, len(order) // 8)
        possible = np.flatnonzero(others)
        for i, segment in enumerate(order):
            rows, values = self.members[segment]
            sums[rows] += weight[segment] * values
            if (i + 1) % check == 0 and len(possible) > k:
                best = possible[np.argpartition(-sums[possible], k - 1)[:k]]
                least = (self.vectors[best] @ query).min()
                possible = possible[sums[possible] + rest[i] >= least]
                if len(possible) <= 8 * k:
                    break
        scores = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible][best], scores[best]

    def _next_in_dimension(self, order: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """For each segment in order, the impact of its dimension's next segment, or 0."""
        dimension = self.dimension[order]
        by_dimension = np.argsort(dimension, kind="stable")
        later = np.zeros(len(order), np.int64)
        same = dimension[by_dimension][:-1] == dimension[by_dimension][1:]
        later[by_dimension[:-1][same]] = impact[order][by_dimension[1:][same]]
        return later


def integer_vectors(df: DataFrame, scale: int = 1024) -> DataFrame:
    """Rows of ``vec_id`` and ``vector`` (floor of ``scale`` times each component), without the rows
    whose id or vector is null or whose vector holds a null or non-finite component."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return (df.where(F.col("vec_id").isNotNull() & finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """For each row of ``queries``, its ``k`` best inner products with the rows of ``vectors``.

    Both have ``vec_id`` and ``vector``, an array of integers. A query never meets rows of its own id.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, a
    repeated id counts once with one of its vectors, and fewer rows return fewer ranks. All vectors
    must have equal length.

    Vectors are split into blocks by a hash of their id, and queries into blocks of a quarter that
    many; every pair of blocks is one group, so a task holds two blocks at a time whatever the size of the tables.
    """
    vectors, queries = (df.select("vec_id", "vector").dropDuplicates(["vec_id"]) for df in (vectors, queries))
    blocks = max(1, math.ceil(vectors.count() / block))
    query_blocks = max(1, math.ceil(4 * queries.count() / block))

    def part(count: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    both = (vectors.select(part(blocks).alias("block"), every(query_blocks).alias("query_block"), "vec_id", "vector",
                           F.lit(False).alias("asks"))
            .unionByName(queries.select(every(blocks).alias("block"), part(query_blocks).alias("query_block"),
                                        "vec_id", "vector", F.lit(True).alias("asks"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, asks = [], [], []
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            ids.append(batch.column("vec_id").to_numpy(zero_copy_only=False))
            rows.append(values.reshape(batch.num_rows, -1))
            asks.append(batch.column("asks").to_numpy(zero_copy_only=False))
        ids, rows, asks = np.concatenate(ids), np.concatenate(rows), np.concatenate(asks)
        if asks.all() or not asks.any():
            return
        index = ImpactIndex(ids[~asks], rows[~asks])
        for own_id, query in zip(ids[asks], rows[asks]):
            found, scores = index.search(query, k, own_id)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), own_id)), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"])

    found = both.groupBy("block", "query_block").applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

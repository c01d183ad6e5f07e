"""Mixing sources to target weights by fitting each source's token budget exactly.

Every source gets a target number of tokens. Whole passes over the source come first. What
is left of the target is a subset-sum problem over document lengths: documents are counted by
exact length, every length gives its share, and bounded-knapsack dynamic programming fills
the rest. A seeded hash then picks that many documents of each length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minequake.session import checkpoint_dir

EXACT_BUDGET = 1 << 14
GROUP_ROWS = 100_000


def source_targets(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Add ``target`` to rows of ``source``, ``source_size`` and ``weight``.

    Targets share ``total`` by weight but stop at ``most`` times the source's size; what a stopped source
    leaves goes to the others by weight until none is above. A source at its limit stays there, so each
    pass settles at least one source, and all that lie under the common level at once.
    """
    limit = F.col("source_size") * most
    level = 0.0
    while True:
        stopped = limit <= level * F.col("weight")
        spent, weight = sources.agg(F.sum(F.when(stopped, limit).otherwise(0.0)),
                                    F.sum(F.when(stopped, 0.0).otherwise(F.col("weight")))).first()
        following = (total - spent) / weight if weight else level
        if following <= level:
            return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")).cast("double"))
        level = following


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take, with at most ``counts``, to sum up to ``budget`` or
    as little under it as the dynamic programme finds. ``sizes`` are distinct and positive."""
    sizes, counts = [int(s) for s in sizes], [int(c) for c in counts]
    whole = sum(s * c for s, c in zip(sizes, counts))
    if budget >= whole:
        return np.array(counts)
    take = [c * budget // whole for c in counts]
    rest = budget - sum(s * t for s, t in zip(sizes, take))
    # The shares' remainders, in an order that does not favour long or short documents.
    for i in np.random.default_rng(len(sizes)).permutation(len(sizes)):
        more = min(counts[i] - take[i], max(0, rest - EXACT_BUDGET) // sizes[i])
        take[i] += more
        rest -= more * sizes[i]
    # Bit s of reached is set if some of the documents left sum up to s; items halve the counts left.
    reached, steps, full = 1, [], (1 << (rest + 1)) - 1
    for i in np.argsort(sizes):
        left, many = min(counts[i] - take[i], rest // sizes[i]), 1
        while left and not reached >> rest & 1:
            many = min(many, left)
            steps.append((i, many, reached))
            reached |= reached << many * sizes[i] & full
            left -= many
            many *= 2
    at = reached.bit_length() - 1
    for i, many, before in reversed(steps):
        if not before >> at & 1:
            take[i] += many
            at -= many * sizes[i]
    return np.array(take)


def mix_sources(docs: DataFrame, weights: DataFrame, total_share: float = 1.5, most: float = 2.0,
                seed: int = 1) -> DataFrame:
    """How much of each document a mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (tokens); ``weights`` has each ``source`` once with its
    ``weight``. The mix is ``total_share`` times all sizes. Returns ``doc_id``, ``size``, ``source_size``,
    ``target`` (its source's) and ``taken``: the document's size times its copies in the mix, of which there
    are ``most`` (a whole number) at most. Null is a source like any other; null sizes count as 0; a repeated row is a
    document of its own, and equal rows share their copies in any order. Equal input gives equal output.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), "doc_id", "source", "size").alias("draw")).checkpoint()
    groups = max(1, docs.count() // GROUP_ROWS)
    docs = docs.withColumn("part", F.pmod(F.shiftrightunsigned("draw", 32), F.lit(groups)))
    by_source = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = (by_source.join(weights.select(F.col("source").alias("named"), "weight"),
                              F.col("source").eqNullSafe(F.col("named")), "left")
               .select("source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight"))
               .checkpoint())
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * total_share
    sources = source_targets(sources, total, most)

    counted = docs.where("size > 0").groupBy("source", "size", "part").count()
    lengths = counted.groupBy("source", "size").agg(F.sum("count").alias("count"))

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        target, whole = frame["target"].iloc[0], frame["source_size"].iloc[0]
        passes = int(target // whole)
        frame = frame.sort_values("size")
        frame["passes"] = passes
        frame["quota"] = fit_budget(frame["size"].to_numpy(), frame["count"].to_numpy(), round(target - passes * whole))
        return frame[["source", "size", "passes", "quota"]]

    def with_source(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
        right = right.select([F.col(c).alias(f"__{c}") if c in ("source", *keys) else F.col(c) for c in right.columns])
        on = F.col("source").eqNullSafe(F.col("__source"))
        for key in keys:
            on = on & (F.col(key) == F.col(f"__{key}"))
        return left.join(right, on, how).drop("__source", *(f"__{k}" for k in keys))

    quotas = (with_source(lengths, sources).groupBy("source")
              .applyInPandas(fit, "source string, size long, passes long, quota long"))
    # Parts of a length come in order: earlier parts are taken whole, one part is shared out, later ones are left.
    before = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = with_source(counted.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), quotas, "size")
    parts = parts.select("source", "size", "part", "passes", (F.col("quota") - F.col("before")).alias("quota"))
    nth = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("draw", "doc_id"))
    chosen = with_source(docs.withColumn("nth", nth), parts, "size", "part", how="left")
    copies = F.coalesce(F.col("passes") + (F.col("nth") <= F.col("quota")).cast("long"), F.lit(0))
    return (with_source(chosen.withColumn("taken", F.col("size") * copies), sources)
            .select("doc_id", "size", "source_size", "target", "taken"))

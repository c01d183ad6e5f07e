"""Ranks by a distributed radix sort, from the least significant digit to the most significant.

Each pass is a stable counting sort. Rows stand in blocks of bounded size; a count per block and digit value gives,
summed over all blocks, the place where the block's rows of that value begin. A task then needs only
its own block to send every row to its place, so no task ever sorts or holds more than one block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minequake.session import written

DIGIT_BITS = 11
BLOCK_BITS = 15
LOWEST = -(1 << 63)


def digits(value: Column, least: int | None, most: int | None) -> list[Column]:
    """The digits of a long column without nulls, least significant first, that differ between ``least`` and ``most``."""
    if least is None or least == most:
        return []
    bits = ((least ^ most) & ((1 << 64) - 1)).bit_length()
    ordered = value.bitwiseXOR(F.lit(LOWEST)) if bits == 64 else value
    return [F.shiftrightunsigned(ordered, low).bitwiseAND(F.lit((1 << min(DIGIT_BITS, bits - low)) - 1)).cast("int")
            for low in range(0, bits, DIGIT_BITS)]


def _places(keyed: DataFrame) -> DataFrame:
    """Where the rows of each digit value begin in each block's share of the next order."""
    counts = keyed.groupBy(F.col("__block").alias("block"), F.col("__digit").alias("digit")).agg(F.count("*").alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy("digit").agg(F.sum("n").alias("total"))
    first = totals.select("digit", F.coalesce(F.sum("total").over(before.orderBy("digit")), F.lit(0)).alias("first"))
    earlier = F.coalesce(F.sum("n").over(before.partitionBy("digit").orderBy("block")), F.lit(0))
    # One row per digit value, 2,048 at most.
    return (counts.withColumn("earlier", earlier).join(F.broadcast(first), "digit")
            .select("block", "digit", (F.col("first") + F.col("earlier")).alias("place")))


def _move(rows: pa.Table, places: pa.Table) -> pa.Table:
    order = np.argsort(rows.column("__at").to_numpy())
    digit = rows.column("__digit").to_numpy()[order]
    order, digit = order[np.argsort(digit, kind="stable")], np.sort(digit)
    start = np.zeros(1 << DIGIT_BITS, np.int64)
    start[places.column("digit").to_numpy()] = places.column("place").to_numpy()
    at = np.empty(len(order), np.int64)
    at[order] = start[digit] + np.arange(len(order)) - np.searchsorted(digit, digit)
    kept = rows.drop_columns(["__block", "__digit", "__at"])
    return kept.append_column("__at", pa.array(at))


def radix_ranks(rows: DataFrame, keys: list[tuple[str, bool]], rank: str = "rank") -> DataFrame:
    """Add ``rank``, from 1, in the order of ``keys``: names of long columns and whether they descend.

    The first key counts most. Nulls come last; rows equal in all keys get successive ranks. An empty
    table stays empty. A column named like ``rank`` is replaced.
    """
    names = [c for c in rows.columns if c != rank]
    at = F.monotonically_increasing_id()  # dense within each task, so blocks hold at most 2 ** BLOCK_BITS rows
    table = written(rows.select(*names, at.alias("__at")), "radix-sort")
    ends = table.agg(*(f.alias(f"{part}_{i}") for i, (c, _) in enumerate(keys) for part, f in
                       (("least", F.min(c)), ("most", F.max(c)), ("nulls", F.count_if(F.col(c).isNull()))))).first()
    passes = []
    for i, (name, descends) in reversed(list(enumerate(keys))):
        value = F.coalesce(F.col(name), F.lit(0).cast("long"))
        found = digits(value, ends[f"least_{i}"], ends[f"most_{i}"])
        passes += [F.lit((1 << DIGIT_BITS) - 1) - d if descends else d for d in found]
        if ends[f"nulls_{i}"]:
            passes.append(F.col(name).isNull().cast("int"))
    for digit in passes or [F.lit(0)]:  # one pass at least, as it also closes the gaps between tasks
        keyed = table.withColumn("__block", F.shiftright("__at", BLOCK_BITS)).withColumn("__digit", digit)
        moved = (keyed.groupBy("__block").cogroup(_places(keyed).groupBy("block"))
                 .applyInArrow(_move, table.schema))
        table = written(moved, "radix-sort")
    return table.select(*names, (F.col("__at") + 1).alias(rank))

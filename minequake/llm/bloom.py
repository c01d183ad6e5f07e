"""A blocked Bloom filter as a small table, in built-in functions only.

Every value sets four bits of one 64-bit word. The table has at most ``FILTER_WORDS`` rows of 16
bytes whatever the number of values, which makes it safe to broadcast; with very many values
it lets more rows pass, so an exact join must follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 17


def _word(value: Column, words: int) -> tuple[Column, Column]:
    """The filter word of a value and its four bits in that word."""
    h = F.xxhash64(value, F.lit(1))
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
            for i in range(4)]
    return F.pmod(F.xxhash64(value), F.lit(words)), bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def mark_possible(rows: DataFrame, column: str, values: DataFrame, flag: str, words: int = FILTER_WORDS) -> DataFrame:
    """Add ``flag``: false only if ``column`` is surely not in the one column of ``values``."""
    word, bits = _word(F.col(values.columns[0]), words)
    table = values.groupBy(word.alias("__word")).agg(F.bit_or(bits).alias("__bits"))
    word, bits = _word(F.col(column), words)
    return (rows.join(F.broadcast(table), word == F.col("__word"), "left")
            .withColumn(flag, F.coalesce(F.col("__bits").bitwiseAND(bits) == bits, F.lit(False))).drop("__word", "__bits"))

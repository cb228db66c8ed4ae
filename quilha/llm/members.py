"""A bitmap of fixed size that drops most rows without a partner before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def likely_members(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` may be among ``ids`` (a table of one column), and few others.

    Every id sets one of ``BITS`` bits.  The words of the bitmap are broadcast: at
    most a million rows of two numbers, however many ids there are.  The more ids,
    the more rows pass, but never is one with a partner lost.
    """

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(BITS))

    def bit(at: str) -> Column:
        return F.expr(f"shiftleft(1L, cast({at} % 64 as int))")

    named = ids.select(place(ids.columns[0]).alias("_at"))
    words = named.groupBy(F.floor(F.col("_at") / 64).alias("_word")).agg(F.bit_or(bit("_at")).alias("_bits"))
    placed = rows.withColumn("_at", place(key)).withColumn("_word", F.floor(F.col("_at") / 64))
    found = placed.join(F.broadcast(words), "_word").where(F.col("_bits").bitwiseAND(bit("_at")) != 0)
    return found.select(rows.columns)

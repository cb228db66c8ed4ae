"""Comparison of all members of a group, dealt into tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tiled(members: DataFrame, count: str, unit: str, most: int) -> DataFrame:
    """Adds ``block``, ``tile_a`` and ``tile_b`` to members of groups with ``count`` rows.

    A group of up to ``most`` rows is one tile.  A larger one is cut into blocks
    of about half that size by a hash of ``unit``; members of block i go to the
    tiles (i, j) of all blocks j.  So each pair of members meets in a tile, and
    in one only if pairs of one block count where both tile numbers are equal.
    """
    size = F.when(F.col(count) > most, most // 2).otherwise(most)
    return (
        members.withColumn("_blocks", F.ceil(F.col(count) / size).cast("int"))
        .withColumn("block", F.pmod(F.hash(unit), "_blocks"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("tile_a", F.least("block", "_other"))
        .withColumn("tile_b", F.greatest("block", "_other"))
        .drop("_other", "_blocks")
    )

"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quilha.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links``.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links of a
    node to itself don't matter.  Every round points the larger neighbours of a
    node at its smallest one, then the node itself, until nothing changes; long
    chains halve in each round.  Every round is a written table, so a lost
    executor costs no more than that round.
    """
    pairs = stage(_downward(links.select("a", "b")), "links")
    while True:
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        wide = _downward(larger)
        lowest = wide.groupBy("a").agg(F.min("b").alias("low"))
        joined = wide.join(lowest, "a")
        narrow = _downward(
            joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
                lowest.select("a", F.col("low").alias("b"))
            )
        )
        after = stage(narrow, "links")
        if _same(pairs, after):
            break
        pairs = after
    roots = after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def _downward(pairs: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return (
        pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b")
        .distinct()
    )


def _same(before: DataFrame, after: DataFrame) -> bool:
    """Whether two sets of distinct links are equal, by size and summed hashes."""

    def digest(pairs: DataFrame):
        hashed = F.xxhash64("a", "b").cast("decimal(38,0)")
        return pairs.agg(F.count("*"), F.sum(hashed), F.sum(F.hash("a", "b").cast("long"))).first()

    return digest(before) == digest(after)

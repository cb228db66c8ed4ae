"""Running sums that never sort all rows of one key in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, keys: list[str], block: str, order: str, value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the key's rows up to this one, by ``order``.

    ``block`` is a coarser column that rises with ``order``, such as the day of a
    moment.  Rows are summed within their block, and the sums of earlier blocks
    are added, so a key with a large share of all rows is spread over its blocks.
    ``order`` must not repeat within a key, and no column may be null.
    """
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys, block).orderBy(order)
    sums = df.groupBy(*keys, block).agg(F.sum(value).alias("_sum"))
    offsets = sums.select(*keys, block, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    return df.join(offsets, [*keys, block]).withColumn(name, F.col("_before") + F.sum(value).over(within)).drop("_before")

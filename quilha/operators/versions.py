"""Current versions of re-exported rows.

The order export repeats rows and re-sends an order with a later ``updated_at``
when it changes.  The current version of an order is its row with the greatest
``updated_at``; rows equal in id and ``updated_at`` are identical copies, so the
choice is deterministic and independent of row order.  ``max_by`` over a struct
is aggregated partially on the map side, so repeats collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quilha.functions.text import standard_channel


def latest_by_key(df: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``."""
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def current_orders(orders: DataFrame) -> DataFrame:
    """Latest version of every order, with the channel spelling standardised."""
    latest = latest_by_key(orders, "id", "updated_at")
    return latest.withColumn("channel", standard_channel("channel")).select(*orders.columns)


def distinct_items(items: DataFrame) -> DataFrame:
    """Order items with exact repeats removed: one row per item id."""
    return items.dropDuplicates(["id"])

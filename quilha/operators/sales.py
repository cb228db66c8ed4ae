"""The sales-line join: one row per matching pair of an order row and an item row.

``order_items -> product_variants -> products`` are many-to-one lookups into the
catalogue, which is small and bounded (thousands of rows), so Spark plans them
as broadcast hash joins from the scan statistics; if a catalogue ever outgrows
the broadcast threshold the planner falls back to a shuffle join and adaptive
execution splits the hot variant.  The join to the orders is a shuffle join on
the order id, a key with only a handful of lines each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALES_LINE_COLUMNS = (
    "order_id",
    "customer_id",
    "channel",
    "status",
    "order_total",
    "created_at",
    "item_id",
    "product_variant_id",
    "quantity",
    "line_total",
    "product_id",
    "product_name",
    "category_id",
)


def catalogue(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Variant to product lookup: ``(product_variant_id, product_id, product_name, category_id)``.

    Variants whose product is missing drop out (inner join).
    """
    v = variants.select(F.col("id").alias("product_variant_id"), "product_id")
    p = products.select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        "category_id",
    )
    return v.join(p, "product_id")


def sales_lines(
    orders: DataFrame,
    items: DataFrame,
    variants: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Inner join of orders, items, variants and products; null keys never match.

    Every matching pair of an order row and an item row is one output row, so
    repeated export rows count each time.  Columns not used downstream are
    pruned by Catalyst before the scans.
    """
    o = orders.select(
        F.col("id").alias("order_id"),
        "customer_id",
        "channel",
        "status",
        F.col("total").alias("order_total"),
        "created_at",
    )
    i = items.select(
        F.col("id").alias("item_id"),
        "order_id",
        "product_variant_id",
        "quantity",
        "line_total",
    )
    lines = i.join(catalogue(variants, products), "product_variant_id").join(o, "order_id")
    return lines.select(*SALES_LINE_COLUMNS)


def buyer_pairs(lines: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, product_id)`` of sales lines with a known customer.

    Quantity, repeat purchases and different variants of one product collapse
    into one pair; the distinct runs as a partial (map-side) aggregate first.
    """
    return (
        lines.where(F.col("customer_id").isNotNull())
        .select("customer_id", "product_id")
        .distinct()
    )

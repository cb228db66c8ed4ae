"""Products that are bought together in one order."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quilha.operators.sales import sales_lines
from quilha.session import stage
from quilha.sources.tables import Tables

LEAST_BASKETS = 5
LEAST_PER_10_000 = 2


def baskets(lines: DataFrame) -> DataFrame:
    """``order_id, items``: the distinct products of every order with sales lines."""
    return lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))


def basket_rules(orders: DataFrame, least: int = LEAST_BASKETS, least_per_10_000: int = LEAST_PER_10_000) -> DataFrame:
    """Rules "who buys these products also buys that one" from ``orders`` (``items``), with confidence and lift.

    A set of products counts as frequent if at least ``least`` baskets and at
    least ``least_per_10_000`` of 10,000 contain it.  Frequent sets of any size
    are found by parallel FP-growth; each gives one rule per product in it.
    """
    total = orders.count()
    least = max(least, -(-total * least_per_10_000 // 10_000))
    # Half a basket less keeps the share from being rounded up to the next whole basket.
    growth = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(total, 1)))
    sets = growth.fit(orders).freqItemsets.where(F.col("freq") >= least)
    sets = stage(sets.select(F.array_sort("items").alias("items"), "freq"), "frequent-sets")
    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("baskets"), F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "baskets")
    given = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("given"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("alone"))
    both_ways = F.col("given").cast("double") * F.col("alone")
    return rules.join(given, "antecedent").join(alone, "consequent").select(
        F.concat_ws(",", F.col("antecedent").cast("array<string>")).alias("antecedent"), "consequent", "baskets",
        (F.col("baskets") / F.col("given")).alias("confidence"),
        (F.col("baskets").cast("double") * total / both_ways).alias("lift"),
    )


def run_basket_rules(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return basket_rules(stage(baskets(sales_lines(t.store_orders, t.order_items, t.product_variants, t.products)), "baskets"))

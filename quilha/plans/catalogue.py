"""Catalogue hierarchy: roots, depths and paths of categories, and sales rolled
up to the top-level category.

The hierarchy is resolved by pointer doubling: every category keeps a jump to
an ancestor and the chain of categories up to it, and each round replaces the
jump by the jump of that ancestor, doubling the distance covered.  A hierarchy
of height ``h`` resolves in about ``log2(h)`` rounds of one join each, however
many categories there are.  A chain that meets a category it already holds is on
a parent cycle and stops there; such categories have null root, depth and path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quilha.functions.calendar import parse_month
from quilha.functions.money import money_sum
from quilha.operators.sales import sales_lines
from quilha.plans.forecast import TEST_MONTHS, rolling_forecast_series, summarise_backtest
from quilha.session import checkpoint_dir, stage
from quilha.sources.tables import Tables

PATH_SEPARATOR = " > "


def category_tree(categories: DataFrame) -> DataFrame:
    """Per category: ``root_id``, ``depth`` (parent steps to the root) and ``path``.

    A parent id absent from the table ends the chain, so an orphan is its own root.
    """
    spark = categories.sparkSession
    nodes = categories.select("id", "name", "parent_category_id")
    ids = nodes.select(F.col("id").alias("_pid")).distinct()
    # A parent counts only when it exists; otherwise the category is a root.
    state = (
        nodes.join(ids, nodes["parent_category_id"] == ids["_pid"], "left")
        .select(
            F.col("id"),
            F.col("_pid").alias("jump"),
            F.array(F.struct(F.col("id").alias("cid"), F.col("name").alias("cname"))).alias("chain"),
        )
    )
    state = state.withColumn("cyclic", F.lit(False))
    checkpoint_dir(spark)
    while not state.where(F.col("jump").isNotNull()).isEmpty():
        hop = state.select(
            F.col("id").alias("_hid"),
            F.col("jump").alias("_hjump"),
            F.col("chain").alias("_hchain"),
            F.col("cyclic").alias("_hcyclic"),
        )
        meets = F.arrays_overlap(F.col("chain")["cid"], F.col("_hchain")["cid"])
        cyclic = F.col("cyclic") | F.coalesce(F.col("_hcyclic") | meets, F.lit(False))
        state = (
            state.join(hop, state["jump"] == hop["_hid"], "left")
            .withColumn("cyclic", cyclic)
            .select(
                "id",
                F.when(~F.col("cyclic"), F.col("_hjump")).alias("jump"),
                F.when(F.col("cyclic") | F.col("jump").isNull(), F.col("chain"))
                .otherwise(F.concat("chain", "_hchain"))
                .alias("chain"),
                "cyclic",
            )
            .checkpoint(eager=True)
        )
    resolved = ~F.col("cyclic")
    names = F.transform(F.reverse("chain"), lambda c: c["cname"])
    return state.select(
        F.col("id").alias("category_id"),
        F.when(resolved, F.element_at("chain", -1)["cid"]).alias("root_id"),
        F.when(resolved, (F.size("chain") - 1).cast("int")).alias("depth"),
        F.when(resolved, F.array_join(names, PATH_SEPARATOR)).alias("path"),
    )


def root_category_sales(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Units, revenue and lines per top-level category, following parents to the root.

    Lines whose category is unknown or sits on a parent cycle are left out.
    The tree has one row per category, so it joins the lines as a lookup.
    """
    tree = category_tree(categories).where(F.col("root_id").isNotNull())
    roots = categories.select(F.col("id").alias("root_id"), F.col("name").alias("root_name"))
    rolled = lines.join(tree.select("category_id", "root_id"), "category_id")
    return (
        rolled.groupBy("root_id")
        .agg(
            F.sum("quantity").cast("long").alias("units"),
            money_sum("line_total").alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
        )
        .join(roots, "root_id")
        .select("root_id", "root_name", "units", "revenue", "lines")
    )


def category_monthly_demand(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly units and moving-average forecast per top-level category, with the backtest's figures on every row.

    Lines whose category is unknown or sits on a parent cycle are left out.
    """
    tree = stage(category_tree(categories).where("root_id is not null"), "category-roots")
    rolled = lines.join(tree.select("category_id", "root_id"), "category_id")
    series = stage(rolling_forecast_series(rolled, key="root_id"), "category-series")
    tested = series.where(F.col("month").isin(*map(parse_month, TEST_MONTHS)))
    figures = summarise_backtest(tested, "root_id").select("root_id", "mae", "forecast_total")
    roots = categories.select(F.col("id").alias("root_id"), F.col("name").alias("root_name"))
    return series.join(roots, "root_id").join(figures, "root_id", "left").select(
        "root_id", "root_name", "month", F.col("actual").alias("units"), "forecast", "mae",
        F.coalesce("forecast_total", F.lit(0)).alias("forecast_total"),
    )


def run_category_tree(spark: SparkSession, root: str) -> DataFrame:
    return category_tree(Tables(spark, root).categories)


def run_root_category_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    lines = sales_lines(t.store_orders, t.order_items, t.product_variants, t.products)
    return root_category_sales(lines, t.categories)


def run_category_monthly_demand(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    lines = sales_lines(t.store_orders, t.order_items, t.product_variants, t.products)
    return category_monthly_demand(lines, t.categories)

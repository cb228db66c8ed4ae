"""Profiles and load validation of the exported tables.

Every measure is a single-pass aggregate (counts, null counts, ranges) or a
union of such aggregates, one per table or reference, so each table is read
once per measure set and only one small row per group reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quilha.operators.quantiles import exact_percentiles
from quilha.operators.sales import sales_lines
from quilha.sources.tables import TABLE_NAMES, Tables

# Foreign keys between the exported tables: (reference name, child table,
# child column, parent table, parent column).
REFERENCES = (
    ("order_items.order_id", "order_items", "order_id", "store_orders", "id"),
    ("order_items.product_variant_id", "order_items", "product_variant_id", "product_variants", "id"),
    ("product_variants.product_id", "product_variants", "product_id", "products", "id"),
    ("products.category_id", "products", "category_id", "categories", "id"),
    ("categories.parent_category_id", "categories", "parent_category_id", "categories", "id"),
    ("store_orders.customer_id", "store_orders", "customer_id", "customers", "id"),
    ("payments.order_id", "payments", "order_id", "store_orders", "id"),
)
# Tables counted by the load validation and the names they are reported under.
VALIDATION_TABLES = (
    ("customers", "customers"),
    ("orders", "store_orders"),
    ("order_items", "order_items"),
    ("payments", "payments"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def orders_profile(orders: DataFrame) -> DataFrame:
    """One row: row count, creation range and min, max and mean order total."""
    return orders.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        (F.sum("total").cast("double") / F.count("total")).alias("avg_total"),
    )


def order_total_median_skew(orders: DataFrame) -> DataFrame:
    """Exact median of the non-null totals, their mean and the gap between them."""
    stats = exact_percentiles(orders, "total", {"median_total": 0.5}, mean="avg_total")
    # A global aggregate always yields one row, all null when there is no total.
    one = stats.agg(F.first("median_total").alias("median_total"), F.first("avg_total").alias("avg_total"))
    return one.select(
        "median_total", "avg_total", (F.col("avg_total") - F.col("median_total")).alias("gap")
    )


def approx_order_total_median(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median total (rank error at most ``1 / accuracy``) and exact count."""
    return orders.agg(
        F.percentile_approx(F.col("total").cast("double"), 0.5, accuracy).alias("median_total"),
        F.count("total").alias("n"),
    )


def null_profile(orders: DataFrame) -> DataFrame:
    """Null count and share of every column, overall and per channel value as stored.

    One aggregate with a roll-up over the channel computes all groups in a
    single scan; the whole-table row has channel null.
    """
    columns = orders.columns
    counts = orders.rollup("channel").agg(
        F.grouping("channel").alias("_total"),
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n_{i}") for i, c in enumerate(columns)],
    )
    long = counts.unpivot(
        ["channel", "_total", "rows"],
        [f"_n_{i}" for i in range(len(columns))],
        "_slot",
        "nulls",
    )
    names = F.element_at(
        F.array(*[F.lit(c) for c in columns]),
        F.regexp_extract("_slot", r"(\d+)$", 1).cast("int") + 1,
    )
    return long.select(
        F.when(F.col("_total") == 1, F.lit(None).cast("string"))
        .otherwise(F.col("channel"))
        .alias("channel"),
        names.alias("column_name"),
        "rows",
        "nulls",
        (F.col("nulls") / F.col("rows")).alias("null_share"),
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns per table, plus a grand-total row with table_name null."""
    per_table = _union(
        [
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"),
                "rows",
                F.lit(len(df.columns)).cast("long").alias("columns"),
            )
            for name, df in tables.items()
        ]
    )
    total = per_table.agg(F.sum("rows").alias("rows")).select(
        F.lit(None).cast("string").alias("table_name"),
        F.col("rows").cast("long"),
        F.lit(None).cast("long").alias("columns"),
    )
    return per_table.unionByName(total)


def validation_row_total(tables: dict[str, DataFrame]) -> DataFrame:
    """One row with the row counts of the validated tables and their sum."""
    counted = _union(
        [
            tables[source].agg(F.count(F.lit(1)).alias("n")).select(F.lit(label).alias("t"), "n")
            for label, source in VALIDATION_TABLES
        ]
    )
    measures = [
        F.sum(F.when(F.col("t") == label, F.col("n"))).cast("long").alias(label)
        for label, _ in VALIDATION_TABLES
    ]
    return counted.agg(*measures, F.sum("n").cast("long").alias("total"))


def referential_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key: referring rows, null references and references to nothing.

    The referring column is first reduced to its distinct values with their
    counts (map-side combined), so a hot value such as the walk-in customer is
    one row before it is looked up among the referenced keys.
    """
    results = []
    for name, child, column, parent, key in REFERENCES:
        values = tables[child].groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        keys = (
            tables[parent]
            .select(F.col(key).alias("_v"))
            .where(F.col("_v").isNotNull())
            .distinct()
            .withColumn("_found", F.lit(True))
        )
        checked = values.join(keys, "_v", "left")
        missing = F.col("_v").isNotNull() & F.col("_found").isNull()
        results.append(
            checked.agg(
                F.sum("_n").alias("rows"),
                F.sum(F.when(F.col("_v").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
                F.sum(F.when(missing, F.col("_n")).otherwise(0)).alias("broken"),
            ).select(
                F.lit(name).alias("reference"),
                F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
                F.coalesce("broken", F.lit(0)).cast("long").alias("broken"),
            )
        )
    return _union(results)


def duplicate_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, exact repeats, first-column keys and keys
    that come with differing rows (such as an order with a newer version)."""
    results = []
    for name, df in tables.items():
        key = df.columns[0]
        # Distinct rows with their multiplicity; grouping treats nulls as equal.
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        per_key = copies.groupBy(F.col(key).alias("_k")).agg(
            F.count(F.lit(1)).alias("_d"), F.sum("_c").alias("_r")
        )
        results.append(
            per_key.agg(
                F.sum("_r").alias("rows"),
                F.sum("_d").alias("distinct_rows"),
                F.count("_k").alias("keys"),
                F.count_if(F.col("_k").isNotNull() & (F.col("_d") >= 2)).alias("conflicting_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                F.coalesce("distinct_rows", F.lit(0)).cast("long").alias("distinct_rows"),
                (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).cast("long").alias("repeated_rows"),
                F.col("keys").cast("long"),
                F.col("conflicting_keys").cast("long"),
            )
        )
    return _union(results)


def approx_category_buyers(lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per category (HyperLogLog++) and the exact line count."""
    return lines.groupBy("category_id").agg(
        F.approx_count_distinct("customer_id", relative_error).cast("double").alias("approx_buyers"),
        F.count(F.lit(1)).alias("lines"),
    )


def _all(t: Tables, names=TABLE_NAMES) -> dict[str, DataFrame]:
    return {name: t.read(name) for name in names}


def run_orders_profile(spark: SparkSession, root: str) -> DataFrame:
    return orders_profile(Tables(spark, root).store_orders)


def run_order_total_median_skew(spark: SparkSession, root: str) -> DataFrame:
    return order_total_median_skew(Tables(spark, root).store_orders)


def run_approx_order_total_median(spark: SparkSession, root: str) -> DataFrame:
    return approx_order_total_median(Tables(spark, root).store_orders)


def run_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(Tables(spark, root).store_orders)


def run_table_counts(spark: SparkSession, root: str) -> DataFrame:
    return table_counts(_all(Tables(spark, root)))


def run_validation_row_total(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validation_row_total({src: t.read(src) for _, src in VALIDATION_TABLES})


def run_referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    names = {r[1] for r in REFERENCES} | {r[3] for r in REFERENCES}
    return referential_integrity({n: t.read(n) for n in names})


def run_duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_profile(_all(Tables(spark, root)))


def run_approx_category_buyers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx_category_buyers(
        sales_lines(t.store_orders, t.order_items, t.product_variants, t.products)
    )

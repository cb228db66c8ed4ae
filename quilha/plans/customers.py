"""Customer analytics: revenue and frequency, category breadth, the elite cohort
and what it buys, per-customer profiles and accounts that belong to one person.

Revenue and order counts are aggregated on the orders table *before* any join
to the items (joining first would repeat an order's total once per line).
Distinct category counts are exact: they feed a threshold.  Top-k selections
use ``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k
followed by a merge, never as a global sort or a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quilha.functions.calendar import month_start
from quilha.functions.money import money_sum
from quilha.functions.text import digits_only, strip_whitespace
from quilha.operators.sales import sales_lines
from quilha.operators.versions import current_orders, distinct_items, latest_by_key
from quilha.session import stage
from quilha.sources.tables import Tables


def revenue_frequency(orders: DataFrame) -> DataFrame:
    """Per customer_id (null is one group): sum of totals and number of order rows."""
    return orders.groupBy("customer_id").agg(
        money_sum("total").alias("revenue"),
        F.count(F.lit(1)).alias("frequency"),
    )


def category_diversity(lines: DataFrame) -> DataFrame:
    """Exact number of distinct category ids per customer over sales lines.

    Spark plans the distinct count as an aggregate on ``(customer, category)``
    followed by a count per customer, so one very active customer costs at most
    one row per category after the first, map-side, aggregation.
    """
    return lines.groupBy("customer_id").agg(F.count_distinct("category_id").alias("categories"))


def average_ticket(revenue: str = "revenue", orders: str = "frequency"):
    """Unrounded revenue per order as a double; null when revenue is null."""
    return F.col(revenue).cast("double") / F.col(orders)


def customer_metrics(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue, frequency, average ticket and category diversity per customer with lines."""
    money = revenue_frequency(orders.where(F.col("customer_id").isNotNull()))
    breadth = category_diversity(lines.where(F.col("customer_id").isNotNull()))
    return money.join(breadth, "customer_id").select(
        "customer_id",
        "revenue",
        "frequency",
        average_ticket().alias("avg_ticket"),
        "categories",
    )


def ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def elite_customers(
    orders: DataFrame,
    lines: DataFrame,
    min_categories: int = 13,
    k: int = 10,
) -> DataFrame:
    """The ``k`` customers with the highest average ticket among those who bought
    from at least ``min_categories`` distinct categories (ties to the lower id).

    The threshold is applied before the limit.
    """
    broad = customer_metrics(orders, lines).where(F.col("categories") >= min_categories)
    order = [F.col("avg_ticket").desc_nulls_first(), F.col("customer_id").asc()]
    return ranked(broad, order, k).select(
        "rank", "customer_id", "revenue", "frequency", "avg_ticket", "categories"
    )


def units_by_category_name(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Units and line count per category name (the direct category; namesakes merge)."""
    names = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return (
        lines.join(names, "category_id")
        .groupBy("category_name")
        .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"))
    )


def elite_categories(
    orders: DataFrame,
    lines: DataFrame,
    categories: DataFrame,
    min_categories: int = 13,
    customers: int = 10,
    k: int = 10,
) -> DataFrame:
    """Category names the elite cohort bought most units of, ranked 1 to ``k``.

    The cohort has at most ``customers`` rows, so it is broadcast into a
    semi-join that keeps only the cohort's lines.
    """
    cohort = elite_customers(orders, lines, min_categories, customers).select("customer_id")
    cohort_lines = lines.join(F.broadcast(cohort), "customer_id", "left_semi")
    totals = units_by_category_name(cohort_lines, categories)
    order = [F.col("units").desc_nulls_first(), F.col("category_name").asc()]
    return ranked(totals, order, k).select("rank", "category_name", "units")


def category_quantity(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Units and lines per category name over all sales lines."""
    return units_by_category_name(lines, categories)


def customer_profile(
    orders: DataFrame, items: DataFrame, variants: DataFrame, products: DataFrame
) -> DataFrame:
    """Per customer over current order versions: first and last order, order count,
    revenue, ticket, category breadth and favourite category (most units, ties to
    the lower id)."""
    # Read twice (order measures and lines), so computed once and staged,
    # with only the columns used here.
    used = orders.select("id", "customer_id", "channel", "status", "total", "created_at", "updated_at")
    current = stage(
        current_orders(used).where(F.col("customer_id").isNotNull()), "current-orders"
    )
    per_customer = current.groupBy("customer_id").agg(
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        F.count(F.lit(1)).alias("orders"),
        money_sum("total").alias("revenue"),
    )
    lines = sales_lines(current, distinct_items(items), variants, products)
    per_category = lines.groupBy("customer_id", "category_id").agg(
        F.sum("quantity").alias("units")
    )
    breadth = per_category.groupBy("customer_id").agg(
        F.count("category_id").alias("categories"),
        F.max(F.struct(F.col("units"), (-F.col("category_id")).alias("neg_id"))).alias("_best"),
    )
    return per_customer.join(breadth, "customer_id", "left").select(
        "customer_id",
        "first_order_at",
        "last_order_at",
        "orders",
        "revenue",
        average_ticket("revenue", "orders").alias("avg_ticket"),
        F.coalesce(F.col("categories"), F.lit(0)).cast("long").alias("categories"),
        (-F.col("_best.neg_id")).alias("favourite_category_id"),
    )


def customer_dedup(customers: DataFrame) -> DataFrame:
    """Accounts of one person or company, matched on the digits of their tax id.

    ``person_id`` is the lowest id sharing the key; accounts without a usable
    key stand alone.  The key groups are aggregated (with map-side combine) and
    joined back, so a very common key never gathers its rows in one task.
    """
    keyed = customers.select("id", digits_only("tax_id").alias("_key"))
    usable = F.col("_key").isNotNull() & (F.col("_key") != "")
    groups = keyed.where(usable).groupBy("_key").agg(
        F.min("id").alias("_person"), F.count(F.lit(1)).alias("_accounts")
    )
    matched = keyed.join(groups, "_key", "left")
    return matched.select(
        F.col("id").alias("customer_id"),
        F.coalesce(F.col("_person"), F.col("id")).alias("person_id"),
        F.coalesce(F.col("_accounts"), F.lit(1)).cast("long").alias("accounts"),
    )


def customer_master(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person or company: accounts with the same tax-id digits merged.

    The name is that of the lowest account, the email the latest usable one of
    any account, both tidied.  Current orders are added up by account first, so
    a busy account is one row when its group is merged.  ``revenue`` is null
    where no order has a total.
    """
    current = latest_by_key(orders.select("id", "updated_at", "customer_id", "total"))
    bought = current.where("customer_id is not null").groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("total").alias("revenue")
    )
    digits = F.nullif(digits_only("tax_id"), F.lit(""))
    email = F.nullif(F.lower(strip_whitespace("email")), F.lit(""))
    name = F.regexp_replace(strip_whitespace("legal_name"), r"\s+", " ")
    accounts = customers.select(
        "id", "updated_at", digits.alias("tax_id"), email.alias("email"), name.alias("legal_name")
    ).join(bought, F.col("id") == F.col("customer_id"), "left")
    latest = F.when(F.col("email").isNotNull(), F.struct("updated_at", -F.col("id")))
    # Accounts without digits stand alone.
    alone = F.when(F.col("tax_id").isNull(), F.col("id"))
    return accounts.groupBy("tax_id", alone.alias("_alone")).agg(
        F.min("id").alias("person_id"),
        F.count("*").alias("accounts"),
        F.min_by("legal_name", "id").alias("legal_name"),
        F.max_by("email", latest).alias("email"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        money_sum("revenue").alias("revenue"),
    ).select("person_id", "accounts", "tax_id", "legal_name", "email", "orders", "revenue")


def repeat_purchase_rate(orders: DataFrame, days: int = 90) -> DataFrame:
    """Share of customers with a second order within ``days`` of their first, per month of the first.

    Only the two earliest current orders of a customer are needed; each task
    passes on no more than two per customer.
    """
    current = latest_by_key(orders.select("id", "updated_at", "customer_id", "created_at")).where("customer_id is not null")
    earliest = Window.partitionBy("customer_id").orderBy("created_at")
    two = current.select("customer_id", "created_at", F.row_number().over(earliest).alias("place")).where("place <= 2")
    first, last = F.min("created_at"), F.max("created_at")
    soon = (F.count("*") == 2) & (last <= first + F.make_dt_interval(F.lit(days)))
    return two.groupBy("customer_id").agg(month_start(first).alias("month"), soon.alias("repeats")).groupBy("month").agg(
        F.count("*").alias("customers"), F.count_if("repeats").alias("repeaters"), F.avg(F.col("repeats").cast("int")).alias("rate")
    )


def _lines(t: Tables) -> DataFrame:
    return sales_lines(t.store_orders, t.order_items, t.product_variants, t.products)


def run_revenue_frequency(spark: SparkSession, root: str) -> DataFrame:
    return revenue_frequency(Tables(spark, root).store_orders)


def run_category_diversity(spark: SparkSession, root: str) -> DataFrame:
    return category_diversity(_lines(Tables(spark, root)))


def run_customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_metrics(t.store_orders, _lines(t))


def run_elite_customers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return elite_customers(t.store_orders, _lines(t))


def run_elite_categories(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return elite_categories(t.store_orders, _lines(t), t.categories)


def run_category_quantity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_quantity(_lines(t), t.categories)


def run_customer_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_profile(t.store_orders, t.order_items, t.product_variants, t.products)


def run_customer_dedup(spark: SparkSession, root: str) -> DataFrame:
    return customer_dedup(Tables(spark, root).customers)


def run_customer_master(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    master = customer_master(t.customers, t.store_orders)
    return stage(master, "customer-master")


def run_repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return repeat_purchase_rate(Tables(spark, root).store_orders)

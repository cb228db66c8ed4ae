"""Gold tables for reporting: the sales star schema, the order ledger and the replenishment plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quilha.functions.calendar import day_range, parse_month, sale_date, weekday_name, weekday_number
from quilha.functions.money import SUM_TYPE
from quilha.operators.sales import sales_lines
from quilha.operators.versions import current_orders, distinct_items
from quilha.plans.forecast import SERIES_END, rolling_forecast_series
from quilha.plans.ingest import csv_scan, typed_table
from quilha.session import scratch_path, stage
from quilha.sources.landing import csv_records
from quilha.sources.tables import Tables

UNKNOWN = -1
QUANTITY_TYPE = "decimal(28,4)"


# --- sales star schema ---------------------------------------------------------------


def sales_facts(orders: DataFrame, items: DataFrame, variants: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order line, whatever its references point to.

    Lines take date, channel, location and customer from the current version of
    their order; repeated lines count once.  A customer or product that isn't in
    its table becomes the unknown member -1.  Orders look up their customers
    before they meet their lines, so that join has one row per order.
    """
    known_customers = customers.select(F.col("id").alias("customer_id"), F.col("id").alias("customer_key")).distinct()
    current = current_orders(orders.select("id", "updated_at", "created_at", "channel", "location_id", "customer_id"))
    sales = current.join(known_customers, "customer_id", "left").select(
        F.col("id").alias("order_id"), sale_date("created_at").alias("sale_date"), "customer_key", "channel", "location_id"
    )
    known_products = products.select(F.col("id").alias("product_id")).distinct()
    sellable = variants.dropDuplicates(["id"]).join(known_products, "product_id").select(
        F.col("id").alias("product_variant_id"), F.col("product_id").alias("product_key")
    )
    lines = distinct_items(items.select("id", "order_id", "product_variant_id", "quantity", "line_total"))
    return lines.join(sellable, "product_variant_id", "left").join(sales, "order_id", "left").select(
        F.col("id").alias("item_id"), "order_id", "sale_date",
        F.coalesce("customer_key", F.lit(UNKNOWN)).alias("customer_key"),
        F.coalesce("product_key", F.lit(UNKNOWN)).alias("product_key"),
        "channel", "location_id", "quantity", "line_total",
    )


def date_dimension(facts: DataFrame) -> DataFrame:
    """Every date from the first to the last sale, with its calendar fields."""
    bounds = facts.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last")).where("first is not null")
    days = bounds.select(F.explode(day_range(F.col("first"), F.col("last"))).alias("sale_date"))
    return days.select(
        "sale_date", F.year("sale_date").alias("year"), F.quarter("sale_date").alias("quarter"), F.month("sale_date").alias("month"),
        weekday_number("sale_date").alias("weekday"), weekday_name(weekday_number("sale_date")).alias("weekday_name"),
    )


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Every customer account and the unknown member."""
    rows = customers.select(F.col("id").alias("customer_key"), "person_type", "legal_name", "trade_name", "is_active", "created_at")
    return _with_unknown(rows, "customer_key", "legal_name")


def product_dimension(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product with the name of its category, and the unknown member."""
    names = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name")).dropDuplicates(["category_id"])
    rows = products.join(names, "category_id", "left").select(
        F.col("id").alias("product_key"), F.col("name").alias("product_name"), "category_id", "category_name", "unit_of_measure", "is_active"
    )
    return _with_unknown(rows, "product_key", "product_name")


def _with_unknown(rows: DataFrame, key: str, name: str) -> DataFrame:
    values = {key: UNKNOWN, name: "unknown"}
    member = rows.sparkSession.range(1).select(*[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in rows.schema])
    return rows.unionAll(member)


def write_star_schema(tables: Tables, target: str) -> DataFrame:
    """Replaces ``fact_sales``, ``dim_date``, ``dim_customer`` and ``dim_product`` under ``target``; returns the facts."""
    facts = sales_facts(tables.store_orders, tables.order_items, tables.product_variants, tables.products, tables.customers)
    stored = _write(facts, f"{target}/fact_sales")
    _write(date_dimension(stored), f"{target}/dim_date")
    _write(customer_dimension(tables.customers), f"{target}/dim_customer")
    _write(product_dimension(tables.products, tables.categories), f"{target}/dim_product")
    return stored


def _write(table: DataFrame, path: str) -> DataFrame:
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.parquet(path)


def run_sales_star_schema(spark: SparkSession, root: str) -> DataFrame:
    return write_star_schema(Tables(spark, root), scratch_path(spark, "star"))


# --- order ledger ------------------------------------------------------------------------


def order_ledger(
    orders: DataFrame, payments: DataFrame, landing_lines: DataFrame, records: DataFrame | None = None
) -> DataFrame:
    """What was ordered, paid, invoiced and refunded, one row per order id found anywhere.

    The four sources are put below each other and added up by order, so none
    multiplies another.  Only approved payments, authorised invoices and refunded
    returns count.  Invoices and returns are the landed CSV files of those names;
    a run that has stored the parsed records of all landed files passes them as ``records``.
    """
    files = ("fiscal_invoices.csv", "returns.csv")
    if records is None:
        name = F.lower(F.regexp_extract("path", r"([^/]*)$", 1))
        records = stage(csv_records(landing_lines.where(name.isin(*files))), "ledger-records")
    else:
        # Names made of digits only are read back from the folders as numbers.
        records = records.where(F.lower("file_name").isin(*files)).withColumn("table_name", F.col("table_name").cast("string"))

    def landed(table: str, amount: str) -> DataFrame:
        return typed_table(records, table, [("order_id", "bigint"), ("status", "string"), (amount, SUM_TYPE)])

    version = F.struct("updated_at", "status", F.col("total"))
    rows = orders.select(F.col("id").alias("order_id"), version.alias("version"))
    for source, amount, status, measure in (
        (payments, "amount", "approved", "paid"),
        (landed("fiscal_invoices", "total_amount"), "total_amount", "authorized", "invoiced"),
        (landed("returns", "total_refund_amount"), "total_refund_amount", "refunded", "refunded"),
    ):
        counted = F.when(F.col("status") == status, F.col(amount)).cast(SUM_TYPE)
        rows = rows.unionByName(source.select("order_id", counted.alias(measure)), allowMissingColumns=True)
    sums = [F.coalesce(F.sum(m), F.lit(0)).cast(SUM_TYPE).alias(m) for m in ("paid", "invoiced", "refunded")]
    ledger = rows.where("order_id is not null").groupBy("order_id").agg(F.max("version").alias("version"), *sums)
    return ledger.select("order_id", "version.status", F.col("version.total").alias("order_total"), "paid", "invoiced", "refunded")


def run_order_ledger(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _write(order_ledger(t.store_orders, t.payments, t.landing_lines), scratch_path(spark, "order-ledger"))


# --- replenishment -------------------------------------------------------------------------


def stock_on_hand(landing_lines: DataFrame, variants: DataFrame, before: str) -> DataFrame:
    """``product_id, on_hand`` from landed stock movements that occurred before the date ``before``.

    A movement counts once, as its first record says (by folder, then line).
    """
    moves = csv_scan(landing_lines, keep_line=True).where("id is not null")
    first = moves.groupBy("id").agg(
        F.min_by(F.struct("product_variant_id", "quantity", "occurred_at"), F.struct("folder", "_line")).alias("move")
    )
    by_variant = first.select("move.*").where(F.col("occurred_at") < before).groupBy("product_variant_id").agg(
        F.sum("quantity").alias("quantity")
    )
    products = variants.dropDuplicates(["id"]).select(F.col("id").alias("product_variant_id"), "product_id")
    return by_variant.join(products, "product_variant_id").groupBy("product_id").agg(F.sum("quantity").cast(QUANTITY_TYPE).alias("on_hand"))


def replenishment_plan(lines: DataFrame, products: DataFrame, stock: DataFrame, last_month: str = SERIES_END) -> DataFrame:
    """Units to reorder for the month after ``last_month``: the three-month mean demand less the stock, rounded up.

    One row per product.  Products without three full months of sales history have no forecast.
    """
    demand = rolling_forecast_series(lines, last_month).where(F.col("month") == parse_month(last_month))
    planned = products.select(F.col("id").alias("product_id")).join(
        demand.select("product_id", F.col("rolling_mean").alias("forecast")), "product_id", "left"
    ).join(stock, "product_id", "left")
    on_hand = F.coalesce("on_hand", F.lit(0)).cast(QUANTITY_TYPE)
    # Three times the forecast is a whole number, which keeps the difference exact.
    missing = (F.round(F.col("forecast") * 3).cast("decimal(18,0)") - on_hand * 3) / 3
    return planned.select(
        "product_id", "forecast", on_hand.alias("on_hand"), F.greatest(F.ceil(missing), F.when(F.col("forecast").isNotNull(), 0)).cast("long").alias("reorder")
    )


def run_replenishment_plan(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    lines = sales_lines(t.store_orders, t.order_items, t.product_variants, t.products)
    return replenishment_plan(lines, t.products, stock_on_hand(t.landing_lines, t.product_variants, "2026-04-01"))

"""The nightly run of the warehouse: bronze, silver and gold tables in one go, checked before they are published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quilha.functions.money import SUM_TYPE
from quilha.operators.versions import distinct_items
from quilha.plans.customers import customer_master
from quilha.plans.gold import order_ledger, write_star_schema
from quilha.plans.ingest import parsed_records, reload_bronze_overwrite
from quilha.plans.silver import read_silver, write_silver_orders
from quilha.session import scratch_path
from quilha.sources.tables import Tables

GOLD = {"sales": "fact_sales", "dates": "dim_date", "customers": "dim_customer", "products": "dim_product"}
KEYS = {"dates": "sale_date", "customers": "customer_key", "products": "product_key"}
AMOUNTS = {
    ("silver", "orders"): "total", ("silver", "order_items"): "line_total",
    ("gold", "sales"): "line_total", ("gold", "order_ledger"): "paid",
}


class FailedCheck(ValueError):
    """The new gold tables contradict the silver ones or each other."""


class WarehouseSources(Tables):
    """The exported tables, with orders and order lines taken from the silver layer."""

    def __init__(self, tables: Tables, silver: str) -> None:
        super().__init__(tables.spark, tables.root)
        self.silver = silver

    @property
    def store_orders(self) -> DataFrame:
        return read_silver(self.spark, f"{self.silver}/orders", merged=False)

    @property
    def order_items(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.silver}/order_items")


def refresh_warehouse(tables: Tables, target: str) -> DataFrame:
    """Replaces all tables under ``target`` and returns ``layer, table_name, rows, amount`` as stored.

    The gold tables are built beside the published ones and take their place only
    if :func:`check_gold` finds nothing wrong; otherwise the run ends and the
    earlier gold tables stay.  A rerun on the same input gives the same tables.
    """
    spark = tables.spark
    bronze, silver, gold = (f"{target}/{layer}" for layer in ("bronze", "silver", "gold"))
    # The landed files are parsed once, for the bronze tables and for the ledger.
    records = parsed_records(spark, tables.landing_lines)
    loaded = [r.table_name for r in reload_bronze_overwrite(spark, tables.landing_lines, bronze, records).select("table_name").collect()]

    write_silver_orders(tables.store_orders, f"{silver}/orders")
    distinct_items(tables.order_items).write.mode("overwrite").parquet(f"{silver}/order_items")
    current = WarehouseSources(tables, silver)
    customer_master(tables.customers, current.store_orders).write.mode("overwrite").parquet(f"{silver}/customers")

    built = scratch_path(spark, "gold")
    write_star_schema(current, built)
    new = {name: spark.read.parquet(f"{built}/{folder}") for name, folder in GOLD.items()}
    check_gold(new, current.order_items)
    new["order_ledger"] = order_ledger(current.store_orders, tables.payments, tables.landing_lines, records)
    for name, rows in new.items():
        rows.write.mode("overwrite").parquet(f"{gold}/{name}")

    written = [("bronze", name) for name in loaded] + [("silver", name) for name in ("orders", "order_items", "customers")]
    return reduce(DataFrame.unionAll, (_stored_rows(spark, target, *table) for table in written + [("gold", name) for name in new]))


def check_gold(gold: dict[str, DataFrame], items: DataFrame) -> None:
    """Raises :class:`FailedCheck` unless the sales match the order lines and every key stands once in its dimension."""
    sums = [tuple(rows.agg(F.count("*"), F.sum("line_total")).first()) for rows in (gold["sales"], items)]
    if sums[0] != sums[1]:
        raise FailedCheck(f"sales have {sums[0]} rows and amount, order lines {sums[1]}")
    for name, key in KEYS.items():
        if not gold[name].groupBy(key).count().where("count > 1").isEmpty():
            raise FailedCheck(f"{name} repeat a {key}")
        if not gold["sales"].where(F.col(key).isNotNull()).join(gold[name], key, "left_anti").isEmpty():
            raise FailedCheck(f"sales have a {key} that {name} lack")


def _stored_rows(spark: SparkSession, target: str, layer: str, name: str) -> DataFrame:
    amount = AMOUNTS.get((layer, name))
    total = F.sum(amount) if amount else F.lit(None)
    return spark.read.parquet(f"{target}/{layer}/{name}").agg(F.count("*").alias("rows"), total.cast(SUM_TYPE).alias("amount")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows", "amount"
    )


def run_warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh_warehouse(Tables(spark, root), scratch_path(spark, "warehouse"))

"""The retail tables as stored: one Parquet dataset per table under a root folder.

Reads are lazy, so Catalyst prunes columns and pushes filters into each scan;
nothing is cached here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The exported tables this package works on, in load-report order.
TABLE_NAMES = (
    "store_orders",
    "order_items",
    "payments",
    "customers",
    "products",
    "product_variants",
    "categories",
    "landing_lines",
)


class Tables:
    """Access to the tables stored under ``root`` as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def store_orders(self) -> DataFrame:
        return self.read("store_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.read("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.read("payments")

    @property
    def customers(self) -> DataFrame:
        return self.read("customers")

    @property
    def products(self) -> DataFrame:
        return self.read("products")

    @property
    def product_variants(self) -> DataFrame:
        return self.read("product_variants")

    @property
    def categories(self) -> DataFrame:
        return self.read("categories")

    @property
    def landing_lines(self) -> DataFrame:
        return self.read("landing_lines")

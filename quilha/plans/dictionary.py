"""Data dictionary: type, gaps, distinct values and range of every column.

All columns of all tables share one distinct aggregate: their values are laid out
as (table, column, value) rows, which collapse before the shuffle.  Gaps and
ranges come from one plain aggregate per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quilha.sources.tables import Tables

TABLES = ("store_orders", "order_items", "payments", "customers", "products", "product_variants", "categories")


def data_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of ``tables``, over all their rows as they stand.

    Values are compared as stored.  ``min_value`` and ``max_value`` follow the
    column's own order and are written as text; they are null where a column has
    no value.
    """
    parts = [_ranges(name, table) for name, table in tables.items()]
    ranges = reduce(DataFrame.unionByName, parts)
    values = reduce(DataFrame.unionByName, (_values(name, table) for name, table in tables.items()))
    key = ["table_name", "position"]
    distinct = values.groupBy(*key, "value").agg(F.lit(1).alias("one")).groupBy(*key).agg(F.count("*").alias("distinct_values"))
    return ranges.join(distinct, key, "left").select(
        "table_name", "position", "column_name", "data_type", "rows", "nulls",
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"), "min_value", "max_value",
    )


def _ranges(name: str, table: DataFrame) -> DataFrame:
    measures = [F.count("*").alias("rows")]
    for i, column in enumerate(table.columns):
        value = F.col(f"`{column}`")
        measures += [F.count(value).alias(f"n{i}"), F.min(value).alias(f"min{i}"), F.max(value).alias(f"max{i}")]
    described = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(column).alias("column_name"), F.lit(kind).alias("data_type"),
            (F.col("rows") - F.col(f"n{i}")).alias("nulls"),
            F.col(f"min{i}").cast("string").alias("min_value"), F.col(f"max{i}").cast("string").alias("max_value"),
        )
        for i, (column, kind) in enumerate(table.dtypes)
    ]
    whole = table.agg(*measures)
    return whole.select(F.lit(name).alias("table_name"), "rows", F.inline(F.array(*described)))


def _values(name: str, table: DataFrame) -> DataFrame:
    """Every value that isn't null, as text; equal texts are equal values of one type."""
    cells = [F.struct(F.lit(i + 1).alias("position"), F.col(f"`{c}`").cast("string").alias("value")) for i, c in enumerate(table.columns)]
    return table.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells))).where("value is not null")


def run_data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return data_dictionary({name: tables.read(name) for name in TABLES})

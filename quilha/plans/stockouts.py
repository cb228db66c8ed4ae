"""When each store ran out of each variant, and for how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quilha.operators.running import running_sum
from quilha.plans.ingest import csv_scan
from quilha.session import stage
from quilha.sources.tables import Tables

SHELF = ["product_variant_id", "location_id"]
LEVEL_TYPE = "decimal(28,4)"


def latest_movements(landing_lines: DataFrame) -> DataFrame:
    """Each landed stock movement once, as its last record says (by folder, then line).

    Later deliveries correct earlier ones.  Movements whose last record lacks the
    variant, the location, the quantity or the moment are left out.
    """
    fields = [*SHELF, "quantity", "occurred_at"]
    records = csv_scan(landing_lines, keep_line=True).where("id is not null")
    last = records.groupBy("id").agg(F.max_by(F.struct(*fields), F.struct("folder", "_line")).alias("move"))
    return last.select("id", "move.*").dropna(subset=fields)


def stockout_periods(movements: DataFrame) -> DataFrame:
    """One row per variant, location and unbroken stretch with stock at or below zero.

    Stock is the sum of all quantities up to a moment, in the order in which they
    occurred, however late they were delivered.  ``ended_at`` is null for a
    stretch that still lasts; ``lowest`` is the lowest stock within it.
    """
    moments = movements.groupBy(*SHELF, "occurred_at").agg(F.sum("quantity").cast(LEVEL_TYPE).alias("quantity"))
    moments = stage(moments.withColumn("day", F.to_date("occurred_at")), "stock-moments")
    levels = running_sum(moments, SHELF, "day", "occurred_at", "quantity", "stock")
    levels = stage(levels.withColumn("filled", (F.col("stock") > 0).cast("long")), "stock-levels")
    # Moments with the same number of filled ones before them: a stretch without stock and the moment that ends it.
    numbered = running_sum(levels, SHELF, "day", "occurred_at", "filled", "number")
    stretches = numbered.groupBy(*SHELF, (F.col("number") - F.col("filled")).alias("stretch")).agg(
        F.min(F.when(F.col("filled") == 0, F.col("occurred_at"))).alias("started_at"),
        F.min(F.when(F.col("filled") == 1, F.col("occurred_at"))).alias("ended_at"),
        F.min("stock").cast(LEVEL_TYPE).alias("lowest"),
    )
    return stretches.where("started_at is not null").drop("stretch")


def run_stockout_periods(spark: SparkSession, root: str) -> DataFrame:
    return stockout_periods(latest_movements(Tables(spark, root).read("landing_deliveries")))

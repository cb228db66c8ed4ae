"""History of supplier costs and lead times, kept up to date with each delivery of the price lists.

The stored table is a log of changes, one partition per delivery date.  Applying
a delivery compares its quotes with what the earlier partitions say and replaces
its own partition alone.  Applying it again, or after a stop half-way, therefore
gives the same table, and stored rows are never rewritten for a new delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quilha.plans.ingest import typed_table
from quilha.session import scratch_path
from quilha.sources.landing import csv_records
from quilha.sources.tables import Tables

OFFER = ["supplier_id", "product_variant_id"]
TERMS = ["cost", "lead_time_days"]
CHANGES = "supplier_id long, product_variant_id long, cost decimal(18,4), lead_time_days long, quoted boolean, changed_on date"


def price_quotes(landing_lines: DataFrame) -> DataFrame:
    """``delivered_on``, supplier, variant and terms from every landed ``product_suppliers`` file.

    The date is the one in the folder's name; folders without a date, and records
    without a supplier or variant number, are left out.  If a delivery repeats an
    offer, its last record counts (by path, then line).
    """
    day = F.to_date(F.try_to_timestamp(F.regexp_extract("folder", r"\d{4}-\d{2}-\d{2}", 0), F.lit("yyyy-MM-dd")))
    named = F.lower(F.regexp_extract("path", r"([^/]*)$", 1)) == "product_suppliers.csv"
    columns = [(name, "bigint") for name in OFFER] + [("last_quoted_cost", "decimal(18,4)"), ("lead_time_days", "bigint")]
    records = csv_records(landing_lines.where(named))
    quotes = typed_table(records, "product_suppliers", columns, keep=("folder", "path", "first_line"))
    quotes = quotes.withColumn("delivered_on", day).dropna(subset=[*OFFER, "delivered_on"])
    terms = F.struct(F.col("last_quoted_cost").alias("cost"), "lead_time_days")
    last = quotes.groupBy("delivered_on", *OFFER).agg(F.max_by(terms, F.struct("path", "first_line")).alias("terms"))
    return last.select("delivered_on", *OFFER, "terms.*")


def apply_delivery(quotes: DataFrame, day, target: str) -> None:
    """Records under ``target`` what the delivery of ``day`` changed: new terms, and offers that ended.

    A delivery is complete for each supplier in it; other suppliers keep their
    offers.  Deliveries are applied in the order of their dates.
    """
    now = quotes.select(*OFFER, F.struct(*TERMS).alias("now"))
    state = F.max_by(F.struct("quoted", F.struct(*TERMS).alias("terms")), "changed_on").alias("state")
    earlier = price_changes(quotes.sparkSession, target).where(F.col("changed_on") < F.lit(day)).groupBy(*OFFER).agg(state)
    known = earlier.where("state.quoted").select(*OFFER, F.col("state.terms").alias("before"))
    known = known.join(now.select("supplier_id").distinct(), "supplier_id", "left_semi")
    changed = known.join(now, OFFER, "full").where(~F.col("now").eqNullSafe(F.col("before")))
    rows = changed.select(*OFFER, *[F.col(f"now.{name}").alias(name) for name in TERMS], F.col("now").isNotNull().alias("quoted"))
    rows.write.mode("overwrite").parquet(f"{target}/changed_on={day}")


def price_changes(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(CHANGES).parquet(target)


def update_price_history(quotes: DataFrame, target: str) -> DataFrame:
    """Applies every delivery in ``quotes`` to the table under ``target``, and returns its whole history."""
    spark = quotes.sparkSession
    stored = scratch_path(spark, "price-quotes")
    quotes.write.partitionBy("delivered_on").parquet(stored)
    quotes = spark.read.schema(quotes.schema).parquet(stored)
    # Makes the table if it isn't there yet.
    spark.createDataFrame([], CHANGES).write.mode("append").partitionBy("changed_on").parquet(target)
    for row in quotes.select("delivered_on").distinct().orderBy("delivered_on").collect():
        apply_delivery(quotes.where(F.col("delivered_on") == F.lit(row.delivered_on)), row.delivered_on, target)
    return price_history(price_changes(spark, target))


def price_history(changes: DataFrame) -> DataFrame:
    """One row per supplier, variant and unbroken run of equal terms; ``valid_to`` is null while they last."""
    following = F.lead("changed_on").over(Window.partitionBy(*OFFER).orderBy("changed_on"))
    return changes.withColumn("valid_to", following).where("quoted").select(
        *OFFER, F.col("changed_on").alias("valid_from"), "valid_to", *TERMS
    )


def run_supplier_price_history(spark: SparkSession, root: str) -> DataFrame:
    lines = Tables(spark, root).read("landing_deliveries")
    return update_price_history(price_quotes(lines), scratch_path(spark, "supplier-prices"))

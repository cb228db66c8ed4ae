"""How the figures of closed months change afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quilha.functions.calendar import month_range, month_start
from quilha.functions.money import SUM_TYPE
from quilha.sources.tables import Tables

VOID = ("cancelled", "refunded")


def sales_restatement(orders: DataFrame) -> DataFrame:
    """Orders and revenue of every sales month, as known at its end and at every later month end.

    At a month's end an order stands as its latest version up to then.  Each
    version adds its order in the month it became known and takes it away in the
    month of the next one; running sums over these changes give all figures, so
    no version is repeated for the months in which it stands.  Cancelled and
    refunded orders don't count.
    """
    columns = ("id", "updated_at", "status", "total", "created_at")
    versions = orders.select(*columns).groupBy("id", month_start("updated_at").alias("known")).agg(
        F.max_by(F.struct("status", "total", "created_at"), "updated_at").alias("order")
    )
    following = F.lead("known").over(Window.partitionBy("id").orderBy("known"))
    standing = versions.withColumn("replaced", following).select("known", "replaced", "order.*").where(
        ~F.coalesce(F.lower(F.trim("status")), F.lit("")).isin(*VOID)
    )
    change = F.explode(F.array(
        F.struct(F.col("known").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("month"), F.lit(-1).alias("sign"))
    ))
    sale_month = month_start("created_at").alias("sale_month")
    changes = standing.select(sale_month, "total", change.alias("change")).where("change.month is not null").groupBy(
        "sale_month", F.greatest("change.month", "sale_month").alias("known_month")
    ).agg(F.sum("change.sign").alias("orders"), F.sum(F.col("total") * F.col("change.sign")).alias("revenue"))

    last = F.lit(orders.agg(month_start(F.max("updated_at"))).first()[0]).cast("date")
    months = orders.select(sale_month).distinct().where(F.col("sale_month") <= last)
    grid = months.select("sale_month", F.explode(month_range(F.col("sale_month"), last)).alias("known_month"))
    so_far = Window.partitionBy("sale_month").orderBy("known_month")
    return grid.join(changes, ["sale_month", "known_month"], "left").select(
        "sale_month", "known_month",
        F.coalesce(F.sum("orders").over(so_far), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).cast(SUM_TYPE).alias("revenue"),
    )


def run_sales_restatement(spark: SparkSession, root: str) -> DataFrame:
    return sales_restatement(Tables(spark, root).store_orders)

"""Store sales per day and per weekday over a full calendar.

The weekday average counts every calendar day between the first and the last
store sale, so days without sales pull the mean down (averaging only the days
with sales overstates quiet weekdays; :func:`weekday_bias` shows both).

Plan shape: the orders are filtered on the channel in the Parquet scan,
reduced to one row per day by a partial + final aggregate, and everything
after that (bounds, calendar, left join, weekday aggregate) works on at most
one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quilha.functions.calendar import day_range, sale_date, weekday_name, weekday_number
from quilha.functions.money import SUM_TYPE, mean_in_cents, money_sum
from quilha.functions.text import standard_status
from quilha.operators.series import fill_daily_gaps
from quilha.operators.versions import current_orders
from quilha.sources.tables import Tables

STORE_CHANNEL = "pos"
# Statuses of orders that did not turn into a sale.
VOID_STATUSES = ("cancelled", "refunded")


def store_orders_of(orders: DataFrame, channel: str = STORE_CHANNEL) -> DataFrame:
    """Rows of one channel, matched exactly as stored ('POS' is not 'pos')."""
    return orders.where(F.col("channel") == F.lit(channel))


def date_bounds(orders: DataFrame) -> DataFrame:
    """First and last sale date and row count per channel value as stored."""
    return orders.groupBy("channel").agg(
        F.min(sale_date("created_at")).alias("first_date"),
        F.max(sale_date("created_at")).alias("last_date"),
        F.count(F.lit(1)).alias("orders"),
    )


def daily_sales(orders: DataFrame, channel: str = STORE_CHANNEL) -> DataFrame:
    """Per date with store orders: sum of totals (null if all null) and row count."""
    store = store_orders_of(orders, channel)
    return store.groupBy(sale_date("created_at").alias("sale_date")).agg(
        money_sum("total").alias("sales"),
        F.count(F.lit(1)).alias("orders"),
    )


def daily_calendar_sales(orders: DataFrame, channel: str = STORE_CHANNEL) -> DataFrame:
    """Gap-free daily series between the first and last store-sale date.

    ``value`` is 0 on days without orders or with only null totals; ``orders``
    is 0 on days without orders.
    """
    daily = daily_sales(orders, channel)
    filled = fill_daily_gaps(
        daily,
        "sale_date",
        {"sales": F.lit(0).cast(SUM_TYPE), "orders": F.lit(0).cast("long")},
    )
    return filled.select(
        "sale_date",
        weekday_number("sale_date").alias("weekday"),
        F.col("sales").alias("value"),
        "orders",
    )


def weekday_average(calendar: DataFrame) -> DataFrame:
    """Weekday means of a gap-free daily series ``(sale_date, weekday, value)``."""
    per_weekday = calendar.groupBy("weekday").agg(
        F.sum("value").alias("_sum"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("value") == 0).alias("zero_days"),
    )
    return per_weekday.select(
        "weekday",
        weekday_name(F.col("weekday")).alias("weekday_name"),
        mean_in_cents(F.col("_sum"), F.col("days")).alias("avg_sales"),
        "days",
        "zero_days",
    ).orderBy("weekday")


def weekday_sales(orders: DataFrame, channel: str = STORE_CHANNEL) -> DataFrame:
    """Average daily store sales per weekday, days without sales counting as zero.

    Columns: weekday (0 = Sunday), weekday_name, avg_sales (cents, halves away
    from zero), days (calendar days of that weekday), zero_days.
    """
    return weekday_average(daily_calendar_sales(orders, channel))


def weekday_bias(orders: DataFrame, channel: str = STORE_CHANNEL) -> DataFrame:
    """Per weekday, the calendar average beside the average over sale days only."""
    calendar = daily_calendar_sales(orders, channel)
    per_weekday = calendar.groupBy("weekday").agg(
        F.sum("value").alias("_sum"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("orders") > 0).alias("sale_days"),
    )
    return per_weekday.select(
        "weekday",
        weekday_name(F.col("weekday")).alias("weekday_name"),
        "days",
        mean_in_cents(F.col("_sum"), F.col("days")).alias("calendar_avg"),
        "sale_days",
        F.when(
            F.col("sale_days") > 0, mean_in_cents(F.col("_sum"), F.col("sale_days"))
        ).alias("sale_day_avg"),
    ).orderBy("weekday")


def clean_weekday_sales(
    orders: DataFrame,
    channel: str = STORE_CHANNEL,
    void_statuses: tuple[str, ...] = VOID_STATUSES,
) -> DataFrame:
    """Weekday averages over current order versions, leaving out void orders.

    Repeats and superseded versions are removed first, the channel spelling is
    standardised, and orders whose status is cancelled or refunded are dropped.
    """
    current = current_orders(orders.select("id", "updated_at", "channel", "status", "created_at", "total"))
    voided = F.coalesce(standard_status("status").isin(*void_statuses), F.lit(False))
    return weekday_sales(current.where(~voided), channel)


def location_weekday_sales(orders: DataFrame, channel: str = STORE_CHANNEL) -> DataFrame:
    """Weekday averages of each store location over its own calendar, from its first to its last order."""
    store = store_orders_of(orders, channel).where("location_id is not null")
    daily = store.groupBy("location_id", sale_date("created_at").alias("sale_date")).agg(money_sum("total").alias("sales"))
    bounds = daily.groupBy("location_id").agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    calendar = bounds.select("location_id", F.explode(day_range(F.col("first"), F.col("last"))).alias("sale_date"))
    value = F.coalesce("sales", F.lit(0).cast(SUM_TYPE))
    filled = calendar.join(daily, ["location_id", "sale_date"], "left").withColumn("value", value)
    per_weekday = filled.groupBy("location_id", weekday_number("sale_date").alias("weekday")).agg(
        F.sum("value").alias("total"), F.count("*").alias("days"), F.count_if(F.col("value") == 0).alias("zero_days")
    )
    return per_weekday.select(
        "location_id", "weekday", weekday_name("weekday").alias("weekday_name"),
        mean_in_cents(F.col("total"), F.col("days")).alias("avg_sales"), "days", "zero_days",
    )


def run_weekday_sales(spark: SparkSession, root: str) -> DataFrame:
    return weekday_sales(Tables(spark, root).store_orders)


def run_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return daily_sales(Tables(spark, root).store_orders)


def run_daily_calendar_sales(spark: SparkSession, root: str) -> DataFrame:
    return daily_calendar_sales(Tables(spark, root).store_orders)


def run_date_bounds(spark: SparkSession, root: str) -> DataFrame:
    return date_bounds(Tables(spark, root).store_orders)


def run_weekday_bias(spark: SparkSession, root: str) -> DataFrame:
    return weekday_bias(Tables(spark, root).store_orders)


def run_clean_weekday_sales(spark: SparkSession, root: str) -> DataFrame:
    return clean_weekday_sales(Tables(spark, root).store_orders)


def run_location_weekday_sales(spark: SparkSession, root: str) -> DataFrame:
    return location_weekday_sales(Tables(spark, root).store_orders)

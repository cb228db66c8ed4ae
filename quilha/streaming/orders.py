"""Streaming views of the order feed.

The feed carries the exported order rows in arrival order, with an arrival
sequence column (a source offset) so "first" and "latest" are well defined
even when a micro-batch is processed by many tasks.  No row is dropped for
lateness, so operator state is kept for every order id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from quilha.functions.calendar import month_start, sale_date, weekday_number
from quilha.functions.money import SUM_TYPE, money_sum
from quilha.functions.text import standard_channel
from quilha.operators.series import fill_daily_gaps
from quilha.plans.weekday import STORE_CHANNEL, weekday_average
from quilha.streaming.tables import computed_once, overwrite_table, replace_rows, same_partitions

ID_BLOCK = 100_000
STATE_COLUMNS = ("channel", "customer_id", "status", "total", "created_at", "updated_at")


def read_order_feed(spark: SparkSession, feed: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """The order feed folder (Parquet files in arrival order) as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed)


def run_available(query_writer, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Start the query with its progress in ``checkpoint``.

    By default everything available now is processed and the call returns
    when it is done; with ``every`` (such as ``"1 minute"``) the query keeps
    running on that interval and is returned to the caller.
    """
    writer = query_writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def order_state_stream(
    feed: DataFrame, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery | None:
    """Keep the current state of every order at ``target``.

    Per id the state is the row with the greatest ``updated_at`` seen so far
    (an older or equal row never replaces it), the channel standardised, and
    ``versions`` the number of distinct ``updated_at`` values seen.  The
    streaming aggregate keeps this per id in the state store; each
    micro-batch's updated ids replace their rows in the table.
    """
    spark = feed.sparkSession
    state = feed.groupBy("id").agg(
        F.max_by(F.struct(*STATE_COLUMNS), F.col("updated_at")).alias("row"),
        F.collect_set("updated_at").alias("_seen"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "id",
            standard_channel(F.col("row.channel")).alias("channel"),
            *[F.col(f"row.{c}").alias(c) for c in STATE_COLUMNS if c != "channel"],
            F.size("_seen").cast("long").alias("versions"),
            F.floor(F.col("id") / ID_BLOCK).alias("id_block"),
        )
        replace_rows(spark, rows, target, ["id"], "id_block")

    return run_available(state.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, every)


def read_order_state(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select("id", *STATE_COLUMNS, "versions")


def daily_channel_sales_stream(
    feed: DataFrame, target: str, checkpoint: str, sequence: str = "_seq", every: str | None = None
) -> StreamingQuery | None:
    """Running order count and sales per channel and day at ``target``.

    Each order id counts once, with the values of its first row in arrival
    order; it is counted on the date of its ``created_at`` however late it
    arrives.  First rows are kept in a table partitioned by month, and the
    days a micro-batch touches are recomputed from the months holding them,
    so late orders update their own day's row.
    """
    spark = feed.sparkSession
    firsts = feed.groupBy("id").agg(
        F.min_by(F.struct("channel", "created_at", "total"), F.col(sequence)).alias("first")
    )
    orders_table = f"{target}/_first_rows"
    daily_table = f"{target}/daily"

    def update(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(
            "id",
            standard_channel(F.col("first.channel")).alias("channel"),
            F.col("first.total").alias("total"),
            sale_date(F.col("first.created_at")).alias("sale_date"),
        ).withColumn("sale_month", month_start("sale_date"))
        with computed_once(new) as rows:
            replace_rows(spark, rows, orders_table, ["id"], "sale_month")
            # At most one row per day of the calendar.
            days = F.broadcast(rows.select("sale_month", "sale_date").distinct())
            recount = (
                same_partitions(spark.read.parquet(orders_table), rows, "sale_month")
                .join(days, ["sale_month", "sale_date"], "left_semi")
                .groupBy("channel", "sale_month", "sale_date")
                .agg(F.count(F.lit(1)).alias("orders"), money_sum("total").alias("sales"))
            )
            with computed_once(recount) as counted:
                replace_rows(spark, counted, daily_table, ["channel", "sale_date"], "sale_month")

    return run_available(firsts.writeStream.outputMode("update").foreachBatch(update), checkpoint, every)


def read_daily_channel_sales(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/daily").select("channel", "sale_date", "orders", "sales")


def weekday_sales_stream(
    feed: DataFrame, target: str, checkpoint: str, channel: str = STORE_CHANNEL, every: str | None = None
) -> StreamingQuery | None:
    """Weekday averages of store sales at ``target``, refreshed after every batch.

    The streaming aggregate keeps one row per sale date (bounded by the
    calendar, not by order volume); each batch sees the full daily table,
    widens the calendar to the current first and last dates and rewrites the
    seven weekday rows.
    """
    spark = feed.sparkSession
    daily = (
        feed.where(F.col("channel") == F.lit(channel))
        .groupBy(sale_date("created_at").alias("sale_date"))
        .agg(money_sum("total").alias("sales"))
    )

    def refresh(batch: DataFrame, batch_id: int) -> None:
        filled = fill_daily_gaps(batch, "sale_date", {"sales": F.lit(0).cast(SUM_TYPE)})
        calendar = filled.select(
            "sale_date", weekday_number("sale_date").alias("weekday"), F.col("sales").alias("value")
        )
        overwrite_table(weekday_average(calendar), target)

    return run_available(daily.writeStream.outputMode("complete").foreachBatch(refresh), checkpoint, every)


def read_weekday_sales(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)

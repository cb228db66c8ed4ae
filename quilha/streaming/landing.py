"""Streaming loads of landed CSV files.

Landed files arrive folder by folder.  A file stream delivers their lines, all
lines of a file in one micro-batch; each micro-batch is parsed with the same
Spark jobs as the batch loaders (:mod:`quilha.sources.landing`), so quoting,
blank lines and typing behave identically.  Writes are tagged with the micro-batch id and
replace their own partition, so a batch re-run after a failure never loads a
file twice, and the file source's checkpoint makes sure no file is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from quilha.plans.ingest import csv_scan, store_load
from quilha.session import checkpoint_dir
from quilha.sources.landing import csv_records, number_lines, text_lines
from quilha.streaming.orders import run_available
from quilha.streaming.tables import replace_rows, table_exists

ID_BLOCK = 100_000
LINE_SCHEMA = "path string, line_number bigint, line string"


def read_landed_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of the files landing under ``folder`` (``<folder>/<batch>/<file>``) as a stream."""
    reader = spark.readStream.format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return text_lines(reader.load(f"{folder.rstrip('/')}/*/*"), folder)


def batch_lines(batch: DataFrame) -> DataFrame:
    """``(path, line_number, line)`` of a micro-batch, numbered here if its lines are not."""
    return batch if "line_number" in batch.columns else number_lines(batch)


def stock_on_hand_stream(
    files: DataFrame, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery | None:
    """Running stock per variant and location from ``stock_movements.csv`` files.

    Each movement id counts once, at its first occurrence (earlier folder,
    then earlier line).  Movements are stored by id with the id of the batch
    that first stored them; the stock table adds each batch's new movements to
    the keys they touch and records that batch, so re-running a batch neither
    re-adds movements nor loses them.
    """
    spark = files.sparkSession
    movements_table = f"{target}/_movements"
    stock_table = f"{target}/on_hand"

    def update(batch: DataFrame, batch_id: int) -> None:
        checkpoint_dir(spark)
        scanned = csv_scan(batch_lines(batch), keep_line=True)
        order = F.struct("folder", "_line")
        firsts = (
            scanned.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.min_by(F.struct("product_variant_id", "location_id", "quantity", "occurred_at"), order).alias("m"))
            .select("id", "m.*")
            .withColumn("id_block", F.floor(F.col("id") / ID_BLOCK))
        )
        if table_exists(spark, movements_table):
            # Only the id blocks this batch touches are read.
            earlier = (
                spark.read.parquet(movements_table)
                .join(F.broadcast(firsts.select("id_block").distinct()), "id_block", "left_semi")
                .where(F.col("batch_id") < batch_id)
                .select("id")
            )
            firsts = firsts.join(earlier, "id", "left_anti")
        new = firsts.withColumn("batch_id", F.lit(batch_id).cast("long")).checkpoint(eager=True)
        replace_rows(spark, new, movements_table, ["id"], "id_block")
        usable = new.where(
            F.col("product_variant_id").isNotNull() & F.col("location_id").isNotNull() & F.col("quantity").isNotNull()
        )
        delta = usable.groupBy("product_variant_id", "location_id").agg(
            F.sum("quantity").cast("decimal(28,4)").alias("d_on_hand"),
            F.count(F.lit(1)).alias("d_movements"),
            F.max("occurred_at").alias("d_last"),
        )
        keys = ["product_variant_id", "location_id"]
        if table_exists(spark, stock_table):
            stored = spark.read.parquet(stock_table).join(delta.select(*keys), keys, "left_semi")
        else:
            stored = spark.createDataFrame(
                [], "product_variant_id long, location_id long, on_hand decimal(28,4), movements long, "
                "last_occurred_at timestamp_ntz, last_batch long"
            )
        joined = delta.join(stored, keys, "left")
        # A key already carrying this batch was updated by an earlier attempt of it.
        fresh = F.coalesce(F.col("last_batch"), F.lit(-1)) < batch_id
        rows = joined.select(
            *keys,
            F.when(fresh, F.coalesce("on_hand", F.lit(0)) + F.col("d_on_hand")).otherwise(F.col("on_hand"))
            .cast("decimal(28,4)").alias("on_hand"),
            F.when(fresh, F.coalesce("movements", F.lit(0)) + F.col("d_movements")).otherwise(F.col("movements"))
            .cast("long").alias("movements"),
            F.when(fresh, F.greatest("last_occurred_at", "d_last")).otherwise(F.col("last_occurred_at"))
            .alias("last_occurred_at"),
            F.lit(batch_id).cast("long").alias("last_batch"),
        )
        replace_rows(spark, rows, stock_table, keys, "location_id")

    return run_available(files.writeStream.foreachBatch(update), checkpoint, every)


def read_stock_on_hand(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/on_hand").select(
        "product_variant_id", F.col("location_id").cast("long").alias("location_id"), "on_hand", "movements", "last_occurred_at"
    )


def bronze_ingest_stream(
    files: DataFrame, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery | None:
    """Load every landed ``.csv`` file exactly once into the bronze tables under ``target``.

    Each micro-batch writes its records into a ``_batch`` partition of every
    table it feeds, replacing that partition if the batch is re-run, and logs
    the files it loaded.  Column types are judged over all batches.
    """
    spark = files.sparkSession
    log_table = f"{target}/_loaded_files"

    def load(batch: DataFrame, batch_id: int) -> None:
        checkpoint_dir(spark)
        records = csv_records(batch_lines(batch)).checkpoint(eager=True)
        store_load(spark, records, target, str(batch_id), partition="_batch")
        loaded = records.groupBy("path", "table_name").agg(
            F.count_if(F.col("record_no") > 1).alias("rows")
        ).withColumn("_batch", F.lit(batch_id).cast("long"))
        loaded.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "_batch"
        ).parquet(log_table)

    return run_available(files.writeStream.foreachBatch(load), checkpoint, every)


def bronze_ingest_summary(spark: SparkSession, target: str) -> DataFrame:
    """Rows and files loaded per table name so far."""
    return spark.read.parquet(f"{target}/_loaded_files").groupBy("table_name").agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("files")
    )

"""Result tables kept up to date by streaming jobs.

Rows are replaced by key inside Parquet partitions: a micro-batch reads only
the partitions its keys fall in, merges, cuts the lineage with a checkpoint
and overwrites exactly those partitions (dynamic partition overwrite).  The
operation is idempotent, which is what makes a re-run micro-batch harmless.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quilha.session import checkpoint_dir


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``; None before its first rows."""
    try:
        table = spark.read.parquet(path)
        table.schema
    except AnalysisException:
        return None
    return table


def table_exists(spark: SparkSession, path: str) -> bool:
    return stored_table(spark, path) is not None


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` kept on disk within the block, so that each use reads them instead of computing them again."""
    kept = rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield kept
    finally:
        kept.unpersist()


def same_partitions(stored: DataFrame, rows: DataFrame, partition: str) -> DataFrame:
    """The part of ``stored`` in the partition folders that ``rows`` fall in; no other folder is read."""
    folders = [row[0] for row in rows.select(partition).distinct().collect()]
    return stored.where(F.col(partition).isin(folders))


def replace_rows(
    spark: SparkSession,
    rows: DataFrame,
    target: str,
    keys: list[str],
    partition: str,
) -> None:
    """Upsert ``rows`` into the Parquet table at ``target`` by ``keys``.

    ``partition`` names a column of ``rows`` the table is partitioned by; only
    the partitions present in ``rows`` are rewritten.
    """
    table = stored_table(spark, target)
    if table is None:
        rows.hint("rebalance", partition).write.mode("overwrite").partitionBy(partition).parquet(target)
        return
    stored = same_partitions(table, rows, partition)
    kept = stored.join(rows.select(*keys), keys, "left_anti")
    merged = kept.unionByName(rows.select(*stored.columns))
    checkpoint_dir(spark)
    merged.checkpoint(eager=True).hint("rebalance", partition).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(partition).parquet(target)


def overwrite_table(df: DataFrame, target: str) -> None:
    """Replace a small result table as a whole."""
    df.write.mode("overwrite").parquet(target)

"""Result tables of streaming jobs: rows replaced by key inside the partitions they fall in."""

from __future__ import annotations

from pyspark.sql import functions as F

from quilha.streaming.tables import computed_once, replace_rows, same_partitions

SCHEMA = "id long, month date, total long"


def rows(spark, *values):
    return spark.createDataFrame(values, SCHEMA.replace("date", "string")).withColumn("month", F.to_date("month"))


def test_rows_are_computed_once_inside_the_block(spark):
    drawn = spark.range(5).select("id", F.expr("uuid()").alias("name"))
    with computed_once(drawn) as kept:
        assert sorted(kept.collect()) == sorted(kept.select("id", "name").where("id >= 0").collect())
    assert not kept.storageLevel.useDisk


def test_only_folders_of_the_rows_are_read(spark, workdir):
    target = f"{workdir}/totals"
    replace_rows(spark, rows(spark, (1, "2026-01-01", 1), (2, "2026-02-01", 2), (3, None, 3)), target, ["id"], "month")
    part = same_partitions(spark.read.parquet(target), rows(spark, (9, "2026-02-01", 9), (8, "2026-03-01", 8)), "month")
    assert [r.id for r in part.collect()] == [2]
    scan = part._jdf.queryExecution().executedPlan().toString()
    assert "month" in scan.split("PartitionFilters: [")[1].split("]")[0]


def test_replaced_rows_keep_the_others_of_their_partition(spark, workdir):
    target = f"{workdir}/totals"
    replace_rows(spark, rows(spark, (1, "2026-01-01", 1), (2, "2026-01-01", 2), (3, "2026-02-01", 3)), target, ["id"], "month")
    replace_rows(spark, rows(spark, (2, "2026-01-01", 20), (4, "2026-03-01", 4)), target, ["id"], "month")
    replace_rows(spark, rows(spark), target, ["id"], "month")
    assert sorted((r.id, r.total) for r in spark.read.parquet(target).collect()) == [(1, 1), (2, 20), (3, 3), (4, 4)]

"""Reports read from an operational relational database over JDBC.

The report's SQL runs inside the database (``query`` option), so grouping and
``DISTINCT`` happen there and only the result crosses the network.  Large
results can be split into parallel reads on a numeric column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_report(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 1,
) -> DataFrame:
    """The result of ``query`` as a DataFrame.

    With ``partition_column`` and ``bounds`` the query is wrapped as a derived
    table and read by ``partitions`` parallel range scans.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column and bounds:
        return (
            reader.option("dbtable", f"({query}) report")
            .option("partitionColumn", partition_column)
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", partitions)
            .load()
        )
    return reader.option("query", query).load()


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, mode: str = "append") -> None:
    """Append (or overwrite) a DataFrame into a database table."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()

"""CSV landing area: catalogue, type inference, DDL, bronze loads and checks.

Everything starts from the landed files' physical lines (see
:mod:`quilha.sources.landing`), so all files of all batch folders are parsed in
one distributed job.  Type inference follows Python's parsers (see
:mod:`quilha.functions.kinds`): the first 1,000 data records of a file decide a
column's declared type, and a full scan gives a Spark type that can hold every
value.  Loads write one Parquet table per CSV table name; only table names and
column types (metadata) ever reach the driver.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quilha.functions.kinds import (
    DATE_FORMAT,
    NULL_TOKENS,
    TIMESTAMP_FORMAT,
    cell_kind,
    has_leading_zero,
    is_clean_bigint,
    is_finite_number,
    kind_rank,
    rank_to_type,
)
from quilha.functions.text import strip_whitespace
from quilha.session import scratch_path, stage
from quilha.sources.landing import (
    assemble_records,
    classify_lines,
    csv_lines,
    csv_records,
    data_cells,
    headers,
    null_token,
)
from quilha.sources.schemas import column_types
from quilha.sources.tables import Tables

SAMPLE_RECORDS = 1000
# Table writes submitted at once; each is its own Spark job sharing the cluster.
PARALLEL_WRITES = 4


# --- catalogue and type inference -------------------------------------------------


def csv_catalog(lines: DataFrame) -> DataFrame:
    """CSV files per folder with the table each loads into and its physical line count."""
    return csv_lines(lines).groupBy("folder", "file_name", "table_name").agg(
        F.count(F.lit(1)).alias("lines")
    )


def classify_values(lines: DataFrame, sample: int = SAMPLE_RECORDS) -> DataFrame:
    """Kind of every distinct sampled cell value per file and header column."""
    records = stage(csv_records(lines, last_record=sample + 1), "sampled-records")
    cells = data_cells(records, sample)
    distinct = cells.select("path", "column_name", "value").distinct()
    return distinct.withColumn("kind", cell_kind(F.col("value")))


def _column_counts(cells: DataFrame, keys: list[str], tokens: tuple[str, ...] | None) -> DataFrame:
    """Per column: the highest kind of its cells and how many fit each type."""
    value = F.col("value")
    if tokens is not None:
        value = F.when(null_token(value, tokens), F.lit(None).cast("string")).otherwise(value)
    kinded = cells.select(*keys, value.alias("value")).withColumn("kind", cell_kind(F.col("value")))
    k = F.col("kind")
    v = F.col("value")
    return kinded.groupBy(*keys).agg(
        F.max(kind_rank(k)).alias("_rank"),
        F.count(k).alias("_n"),
        F.count_if((k == "INTEGER") & is_clean_bigint(v)).alias("_bigint"),
        F.count_if(k.isin("INTEGER", "NUMERIC") & ~has_leading_zero(v) & is_finite_number(v)).alias("_double"),
        F.count_if(k == "DATE").alias("_date"),
        F.count_if(k == "TIMESTAMP").alias("_ts"),
    )


def _safe_type() -> Column:
    """The Spark type that holds every value, from the counts of :func:`_column_counts`."""
    n = F.coalesce("_n", F.lit(0))
    return (
        F.when(n == 0, "string")
        .when(F.col("_bigint") == n, "bigint")
        .when(F.col("_double") == n, "double")
        .when(F.col("_date") == n, "date")
        .when(F.col("_ts") == n, "timestamp_ntz")
        .otherwise("string")
    )


def _column_stats(cells: DataFrame, keys: list[str], tokens: tuple[str, ...] | None) -> DataFrame:
    """Per column: the resolved type and the safe Spark type of its cells."""
    counts = _column_counts(cells, keys, tokens)
    return counts.select(*keys, rank_to_type(F.col("_rank")).alias("type"), _safe_type().alias("safe_type"))


def _file_schema(records: DataFrame, sample: int | None, tokens=None) -> DataFrame:
    head = headers(records)
    stats = _column_stats(data_cells(records, sample), ["path", "ordinal"], tokens)
    joined = head.join(stats, ["path", "ordinal"], "left")
    return joined.select(
        "path",
        "folder",
        "table_name",
        "ordinal",
        "column_name",
        F.coalesce("type", F.lit("VARCHAR")).alias("type"),
        F.coalesce("safe_type", F.lit("string")).alias("safe_type"),
    )


def infer_schema(lines: DataFrame, sample: int = SAMPLE_RECORDS) -> DataFrame:
    """Column types decided by the first ``sample`` data records of every CSV file."""
    records = stage(csv_records(lines, last_record=sample + 1), "sampled-records")
    schema = _file_schema(records, sample)
    return schema.select("folder", "table_name", "ordinal", "column_name", "type")


def full_scan_schema(lines: DataFrame) -> DataFrame:
    """Column types over all records, with a Spark type that holds every value."""
    schema = _file_schema(stage(csv_records(lines), "landing-records"), None)
    return schema.select("folder", "table_name", "ordinal", "column_name", "type", "safe_type")


def schema_drift_report(lines: DataFrame, sample: int = SAMPLE_RECORDS) -> DataFrame:
    """Columns whose sampled type differs from their type over the whole file."""
    records = stage(csv_records(lines), "landing-records")
    sampled = _file_schema(records, sample).select(
        "path", "folder", "table_name", "ordinal", "column_name", F.col("type").alias("sampled_type")
    )
    full = _file_schema(records, None).select("path", "ordinal", F.col("type").alias("full_type"))
    both = sampled.join(full, ["path", "ordinal"])
    return both.where(F.col("sampled_type") != F.col("full_type")).select(
        "folder", "table_name", "column_name", "sampled_type", "full_type"
    )


def infer_folder_ddl(lines: DataFrame, sample: int = SAMPLE_RECORDS) -> DataFrame:
    """One ``CREATE TABLE`` statement per CSV file, columns in header order."""
    schema = infer_schema(lines, sample)
    column_line = F.concat(F.lit("    "), F.col("column_name"), F.lit(" "), F.col("type"))
    grouped = schema.groupBy("folder", "table_name").agg(
        F.sort_array(F.collect_list(F.struct("ordinal", column_line.alias("line")))).alias("_cols")
    )
    body = F.array_join(F.transform("_cols", lambda c: c["line"]), ",\n")
    ddl = F.concat(F.lit("CREATE TABLE "), F.col("table_name"), F.lit(" (\n"), body, F.lit("\n);\n\n"))
    return grouped.select("folder", "table_name", ddl.alias("ddl"))


def write_ddl_scripts(ddl: DataFrame, target: str) -> None:
    """Write one DDL script per folder, statements in table-name order.

    The scripts replace any earlier ones; each folder's script is the text file
    under ``<target>/folder=<folder>/``.
    """
    scripts = ddl.groupBy("folder").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("table_name", "ddl"))), lambda s: s["ddl"]),
            "",
        ).alias("script")
    )
    scripts.repartition("folder").write.mode("overwrite").partitionBy("folder").text(target)


# --- typed loads -------------------------------------------------------------------


def typed_value(value: Column, spark_type: str) -> Column:
    """Cell text as ``spark_type``; text that does not parse becomes null."""
    v = strip_whitespace(value)
    if spark_type == "bigint":
        return v.try_cast("bigint")
    if spark_type == "double":
        return F.regexp_replace(v, "_", "").try_cast("double")
    if spark_type.startswith("decimal"):
        return v.try_cast(spark_type)
    if spark_type == "date":
        return F.when(F.try_to_timestamp(v, F.lit(DATE_FORMAT)).isNotNull(), F.to_date(v, DATE_FORMAT))
    if spark_type == "timestamp_ntz":
        return F.when(
            F.try_to_timestamp(v, F.lit(TIMESTAMP_FORMAT)).isNotNull(),
            F.to_timestamp_ntz(v, F.lit(TIMESTAMP_FORMAT)),
        )
    return value


def bronze_columns(records: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Columns of every table: ``table_name, column_name, ordinal`` and what their cells fit, null tokens left out.

    Counts of several loads can be added up, which gives the types that one load
    of all their files would have.
    """
    head = headers(records)
    cells = data_cells(records).join(F.broadcast(head.select("path", "table_name").distinct()), "path")
    counts = _column_counts(cells, ["table_name", "column_name"], tokens)
    order = head.groupBy("table_name", "column_name").agg(F.min("ordinal").alias("ordinal"))
    return order.join(counts, ["table_name", "column_name"], "left")


def bronze_types(columns: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """``{table_name: [(column_name, type), ...]}`` in header order, from :func:`bronze_columns` of all loads.

    Every value of every file fits its type.  Only metadata is collected: one
    row per column.
    """
    measures = ["_n", "_bigint", "_double", "_date", "_ts"]
    whole = columns.groupBy("table_name", "column_name").agg(
        F.min("ordinal").alias("ordinal"), *[F.sum(m).alias(m) for m in measures]
    )
    rows = whole.select("table_name", "column_name", _safe_type().alias("t"), "ordinal")
    types: dict[str, list[tuple[str, str]]] = {}
    for r in rows.orderBy("table_name", "ordinal", "column_name").collect():
        types.setdefault(r.table_name, []).append((r.column_name, r.t))
    return types


def typed_table(
    records: DataFrame,
    table_name: str,
    columns: list[tuple[str, str]],
    tokens: tuple[str, ...] = NULL_TOKENS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Data records of one table, cells bound to header names and typed.

    Short records are padded with nulls and extra cells dropped.  ``keep`` names
    columns of ``records`` to carry along.
    """
    head = headers(records).where(F.col("table_name") == table_name).groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct("ordinal", "column_name"))).alias("_h")
    ).select("path", F.transform("_h", lambda h: h["column_name"]).alias("_header"))
    # One header per file: broadcast, so that the records of a large file stay in many tasks.
    data = records.where((F.col("table_name") == table_name) & (F.col("record_no") > 1)).join(F.broadcast(head), "path")
    # Cells are picked once each, then cleaned and typed.
    raw = [F.try_element_at("cells", F.nullif(F.array_position("_header", F.lit(c)), F.lit(0)).cast("int")) for c, _ in columns]
    cells = data.select(*keep, *[x.alias(f"_cell{i}") for i, x in enumerate(raw)])
    out = []
    for i, (name, spark_type) in enumerate(columns):
        cell = F.col(f"_cell{i}")
        cleaned = F.when(~null_token(cell, tokens), cell)
        out.append(typed_value(cleaned, spark_type).cast(spark_type).alias(name))
    return cells.select(*out, *keep)


def _file_counts(records: DataFrame) -> DataFrame:
    """Data records per file (files without data records count 0)."""
    return records.groupBy("path", "folder", "table_name").agg(
        F.count_if(F.col("record_no") > 1).alias("rows")
    )


def load_bronze(spark: SparkSession, lines: DataFrame, target: str, mode: str = "append") -> DataFrame:
    """Load every CSV file into the table named after it under ``target``.

    ``mode='append'`` adds the records of every file (a rerun adds them again);
    ``mode='overwrite'`` empties each receiving table once and fills it with all
    its files.  Missing tables are created.  However many loads a table gets, it holds the
    values and types that one load of all its files would give (see
    :func:`store_load`).  Returns rows per folder and table name.
    """
    records = parsed_records(spark, lines)
    store_load(spark, records, target, uuid.uuid4().hex, replace=mode == "overwrite")
    return _file_counts(records).groupBy("folder", "table_name").agg(
        F.sum("rows").cast("long").alias("rows")
    )


def store_load(
    spark: SparkSession,
    records: DataFrame,
    target: str,
    load: str,
    replace: bool = False,
    partition: str | None = None,
) -> None:
    """Adds the ``records`` of one load to the typed tables under ``target``.

    Beside the tables, ``_text`` keeps the records as delivered and ``_columns``
    counts which types the cells of each load fit.  Types are judged over all
    loads.  While they stay as they are, a load only adds its own rows; when one
    changes, the table is written again from the text, so ``1.50`` in a column
    that turns out to hold text is ``1.50`` again.  A load counts once its
    columns are stored, as the last step; an interrupted rewrite is made up for
    by the next load of the table.

    ``replace`` empties each receiving table first.  With ``partition``, tables
    have a column of that name with the number of the load, and storing the same
    load again replaces its rows.
    """
    root = target.rstrip("/")
    columns = stage(bronze_columns(records).withColumn("load", F.lit(load)), "bronze-columns")
    names = [r.table_name for r in columns.select("table_name").distinct().collect()]

    def add(name: str) -> None:
        path, text, log = f"{root}/{name}", f"{root}/_text/{name}", f"{root}/_columns/{name}"
        new = records.where(F.col("table_name") == name).withColumn("load", F.lit(load))
        own = columns.where(F.col("table_name") == name)
        table = earlier = None
        if not replace:
            table, earlier = _stored(spark, path), _stored(spark, log, own)
            if earlier is None and table is not None:
                _store_rows_as_text(table.where(F.col(partition) != load) if partition else table, new, partition, text, log)
                earlier = _stored(spark, log, own)
            elif not _is_finished(spark, path):
                table = None
        _store_part(new, text, replace)
        counted = own if earlier is None else earlier.where(F.col("load") != load).unionByName(own)
        types = bronze_types(counted)[name]
        fits = table is not None and {c: t for c, t in table.dtypes if c != partition} == dict(types)
        if not fits and earlier is not None:
            whole = _stored(spark, text, new).join(counted.select("load").distinct(), "load", "left_semi")
            # The same path may come in several loads, each time with its own header.
            new = whole.withColumn("path", F.concat_ws("/", "load", "path"))
        rows = typed_table(new, name, types, keep=("load",))
        if partition:
            writer = rows.withColumn(partition, F.col("load").cast("long")).drop("load").write.partitionBy(partition)
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic" if fits else "static")
        else:
            writer = rows.drop("load").write.mode("append" if fits else "overwrite")
        writer.parquet(path)
        _store_part(own, log, replace)

    with ThreadPoolExecutor(max_workers=min(PARALLEL_WRITES, max(1, len(names)))) as pool:
        list(pool.map(add, sorted(names)))


def _store_part(rows: DataFrame, path: str, replace: bool) -> None:
    """Writes one load's part of a table that is partitioned by ``load``."""
    mode = "static" if replace else "dynamic"
    rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("load").parquet(path)


def _stored(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, with the schema of ``like``; None if there is none."""
    try:
        return (spark.read.schema(like.schema) if like else spark.read).parquet(path)
    except AnalysisException:
        return None


def _is_finished(spark: SparkSession, path: str) -> bool:
    """Whether the last rewrite of the table at ``path`` came to its end."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def _store_rows_as_text(table: DataFrame, like: DataFrame, partition: str | None, text: str, log: str) -> None:
    """Takes over the rows of a ``table`` that was not filled by :func:`store_load`, as load -1."""
    names = [c for c in table.columns if c != partition]
    values = F.array(*[F.coalesce(table[c].cast("string"), F.lit("")) for c in names])
    rows = table.select(F.lit(2).alias("record_no"), values.alias("cells"))
    head = table.sparkSession.createDataFrame([(1, names)], rows.schema)
    known = {"record_no", "cells"}
    filled = {f.name: F.lit("-1" if f.name == "load" else None).cast(f.dataType) for f in like.schema if f.name not in known}
    filled |= {c: F.lit(text.rsplit("/", 1)[1]) for c in ("table_name", "path")}
    records = head.unionByName(rows).withColumns(filled).select(*[F.col(f.name).cast(f.dataType) for f in like.schema])
    _store_part(records, text, replace=True)
    _store_part(bronze_columns(records).withColumn("load", F.lit("-1")), log, replace=True)


def parsed_records(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """CSV records written once, partitioned by table name, to the shared folder.

    Every table load reads them, so the parse runs once, the lineage back to
    the raw lines is cut (a lost executor does not force a re-parse), and each
    load reads only its own table's partition.
    """
    path = scratch_path(spark, "landing-records")
    csv_records(lines).write.partitionBy("table_name").parquet(path)
    return spark.read.parquet(path)


def reload_bronze_overwrite(
    spark: SparkSession, lines: DataFrame, target: str, records: DataFrame | None = None
) -> DataFrame:
    """Replace every receiving table with the records of all its files.

    Rows and files per table name; running it twice leaves identical tables.
    ``records`` are the :func:`parsed_records` of ``lines``, if there are any yet.
    """
    if records is None:
        records = parsed_records(spark, lines)
    store_load(spark, records, target, uuid.uuid4().hex, replace=True)
    return _file_counts(records).groupBy("table_name").agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("files")
    )


# --- checks on the landed files -------------------------------------------------------


def csv_shape_profile(lines: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Per CSV file: records, short, long and multi-line records, blank lines,
    empty cells and null-token cells."""
    classified = stage(classify_lines(csv_lines(lines)), "classified-lines")
    blanks = classified.groupBy("path").agg(F.count_if("blank").alias("blank_lines"))
    records = assemble_records(classified)
    width = headers(records).groupBy("path").agg(F.count(F.lit(1)).alias("_width"))
    data = records.where(F.col("record_no") > 1).join(width, "path", "left")
    size = F.size("cells")
    per_file = data.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(size < F.col("_width")).alias("short_records"),
        F.count_if(size > F.col("_width")).alias("long_records"),
        F.count_if(F.col("physical_lines") > 1).alias("multiline_records"),
        F.sum(F.size(F.filter("cells", lambda c: c == ""))).alias("empty_cells"),
        F.sum(F.size(F.filter("cells", lambda c: c.isin(*tokens)))).alias("token_cells"),
    )
    files = csv_lines(lines).select("path", "folder", "file_name").distinct()
    counts = ["records", "short_records", "long_records", "multiline_records", "blank_lines", "empty_cells", "token_cells"]
    return (
        files.join(per_file, "path", "left")
        .join(blanks, "path", "left")
        .select("folder", "file_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
    )


def silver_typed_landing(
    spark: SparkSession, lines: DataFrame, target: str | None = None
) -> DataFrame:
    """Validate landed records into good rows and quarantined ones with a reason.

    Reasons, first match wins: ``cell_count`` (cells differ from the header),
    ``bad_id`` (the first header column is ``id`` and its cell is not a whole
    number), ``duplicate_id`` (the id already appeared in an earlier record of
    the same table, ordered by folder then line).  With a ``target``, good
    records are written typed to ``<target>/silver/<table>`` and quarantined
    ones to ``<target>/quarantine``.  Returns counts per table name.
    """
    records = parsed_records(spark, lines)
    head = headers(records).groupBy("path").agg(
        F.count(F.lit(1)).alias("_width"),
        F.min(F.when(F.col("ordinal") == 1, F.col("column_name"))).alias("_first"),
    )
    data = records.where(F.col("record_no") > 1).join(head, "path", "left")
    id_text = strip_whitespace(F.element_at("cells", 1))
    has_id = F.col("_first") == "id"
    whole = id_text.rlike(r"^[+-]?[0-9]+$")
    # Equal numbers compare equal: drop the sign '+' and leading zeros.
    id_key = F.regexp_replace(F.regexp_replace(id_text, r"^\+", ""), r"^(-?)0+(?=[0-9])", "$1")
    shaped = data.withColumn(
        "reason",
        F.when(F.size("cells") != F.col("_width"), F.lit("cell_count")).when(has_id & ~whole, F.lit("bad_id")),
    ).withColumn("_id", F.when(has_id & F.col("reason").isNull(), id_key))
    order = F.struct("folder", "first_line", "path")
    firsts = (
        shaped.where(F.col("_id").isNotNull())
        .groupBy("table_name", "_id")
        .agg(F.min(order).alias("_firstseen"))
    )
    checked = shaped.join(firsts, ["table_name", "_id"], "left").withColumn(
        "reason",
        F.when(
            F.col("reason").isNull() & F.col("_id").isNotNull() & (order != F.col("_firstseen")),
            F.lit("duplicate_id"),
        ).otherwise(F.col("reason")),
    )
    if target is not None:
        checked = checked.checkpoint(eager=True)
        # Good records keep their file's header so they bind and type like a load.
        good = checked.where(F.col("reason").isNull()).select(*records.columns)
        kept = good.unionByName(records.where(F.col("record_no") == 1))
        for name, columns in bronze_types(bronze_columns(kept)).items():
            typed_table(kept, name, columns).write.mode("overwrite").parquet(f"{target.rstrip('/')}/silver/{name}")
        checked.where(F.col("reason").isNotNull()).select(
            "table_name", "path", F.col("first_line").alias("line"), "reason", "cells"
        ).write.mode("overwrite").parquet(f"{target.rstrip('/')}/quarantine")
    reason = F.col("reason")
    counts = checked.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(reason.isNull()).alias("good"),
        F.count_if(reason == "cell_count").alias("cell_count"),
        F.count_if(reason == "bad_id").alias("bad_id"),
        F.count_if(reason == "duplicate_id").alias("duplicate_id"),
    )
    # Header-only files still name a table, with nothing to count.
    tables = records.select("table_name").distinct()
    measures = ["records", "good", "cell_count", "bad_id", "duplicate_id"]
    return tables.join(counts, "table_name", "left").select(
        "table_name", *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in measures]
    )


# --- reading declared tables and querying CSV directly -----------------------------


def csv_scan(
    lines: DataFrame,
    table: str = "stock_movements",
    tokens: tuple[str, ...] = NULL_TOKENS,
    keep_line: bool = False,
) -> DataFrame:
    """Every ``<table>.csv`` of the landing area as typed rows with the declared schema.

    Columns bind by header name; null tokens and empty cells become null; text
    stays as written; values that do not parse as their type become null.
    ``keep_line`` adds ``_line``, the record's first physical line.
    """
    records = csv_records(lines.where(F.col("path").endswith(f"/{table}.csv") | (F.col("path") == f"{table}.csv")))
    records = records.where(F.col("file_name") == f"{table}.csv")
    head = records.where(F.col("record_no") == 1).select("path", F.col("cells").alias("_header"))
    data = records.where(F.col("record_no") > 1).join(F.broadcast(head), "path")
    fields = column_types(table)
    out = []
    for name, spark_type in fields:
        pos = F.array_position("_header", F.lit(name)).cast("int")
        raw = F.when(pos > 0, F.try_element_at("cells", pos))
        cleaned = F.when(null_token(raw, tokens), F.lit(None).cast("string")).otherwise(raw)
        value = cleaned if spark_type == "string" else _declared_value(cleaned, spark_type)
        out.append(value.cast(spark_type).alias(name))
    extra = [F.col("first_line").alias("_line")] if keep_line else []
    return data.select("folder", *out, *extra)


def _declared_value(value: Column, spark_type: str) -> Column:
    if spark_type == "timestamp_ntz":
        v = strip_whitespace(value)
        fmt = "yyyy-MM-dd HH:mm:ss"
        return F.when(F.try_to_timestamp(v, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(v, F.lit(fmt)))
    return typed_value(value, spark_type)


# SQL run on an exported CSV file, with column types inferred on read.
ORDERS_PROFILE_SQL = """
SELECT COUNT(*) AS rows,
       CAST(MIN(created_at) AS TIMESTAMP_NTZ) AS first_at,
       CAST(MAX(created_at) AS TIMESTAMP_NTZ) AS last_at,
       CAST(MIN(total) AS DOUBLE) AS min_total,
       CAST(MAX(total) AS DOUBLE) AS max_total,
       CAST(AVG(total) AS DOUBLE) AS avg_total
FROM {view}
"""


# Cells keep their outer spaces, and quotes inside them are doubled.
CSV_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def export_orders_csv(orders: DataFrame, target: str) -> None:
    """Write orders as headed CSV: timestamps ``yyyy-MM-dd HH:mm:ss``, money with
    two decimals, nulls as empty cells, text quoted when needed.

    Each task writes its own headed part file, so no single writer handles
    the whole table.
    """
    formatted = orders.select(
        *[
            F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c) if t.startswith("timestamp") else F.col(c)
            for c, t in orders.dtypes
        ]
    )
    formatted.write.mode("overwrite").options(header=True, **CSV_TEXT).csv(target)


def csv_sql(spark: SparkSession, path: str, query: str, view: str = "csv_source") -> DataFrame:
    """Run ``query`` (with ``{view}`` as the table) on CSV files without loading them.

    The files are registered as a temporary view with header and inferred
    types; the header line is never read as data.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {view} USING csv "
        f"OPTIONS (path '{path}', header 'true', inferSchema 'true', timestampFormat 'yyyy-MM-dd HH:mm:ss', "
        + ", ".join(f"{k} '{v}'" for k, v in CSV_TEXT.items())
        + ")"
    )
    return spark.sql(query.format(view=view))


def csv_sql_query(spark: SparkSession, orders: DataFrame, target: str) -> DataFrame:
    """The orders profile computed by SQL straight on an exported orders CSV."""
    export_orders_csv(orders, target)
    return csv_sql(spark, target, ORDERS_PROFILE_SQL, view="orders_csv")


def run_csv_catalog(spark: SparkSession, root: str) -> DataFrame:
    return csv_catalog(Tables(spark, root).landing_lines)


def run_classify_values(spark: SparkSession, root: str) -> DataFrame:
    return classify_values(Tables(spark, root).landing_lines)


def run_infer_schema(spark: SparkSession, root: str) -> DataFrame:
    return infer_schema(Tables(spark, root).landing_lines)


def run_full_scan_schema(spark: SparkSession, root: str) -> DataFrame:
    return full_scan_schema(Tables(spark, root).landing_lines)


def run_schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return schema_drift_report(Tables(spark, root).landing_lines)


def run_infer_folder_ddl(spark: SparkSession, root: str) -> DataFrame:
    ddl = infer_folder_ddl(Tables(spark, root).landing_lines)
    write_ddl_scripts(ddl, scratch_path(spark, "ddl"))
    return ddl


def run_load_bronze(spark: SparkSession, root: str) -> DataFrame:
    return load_bronze(spark, Tables(spark, root).landing_lines, scratch_path(spark, "bronze"))


def run_reload_bronze_overwrite(spark: SparkSession, root: str) -> DataFrame:
    return reload_bronze_overwrite(spark, Tables(spark, root).landing_lines, scratch_path(spark, "bronze"))


def run_csv_shape_profile(spark: SparkSession, root: str) -> DataFrame:
    return csv_shape_profile(Tables(spark, root).landing_lines)


def run_silver_typed_landing(spark: SparkSession, root: str) -> DataFrame:
    return silver_typed_landing(spark, Tables(spark, root).landing_lines, scratch_path(spark, "landing"))


def run_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    return csv_scan(Tables(spark, root).landing_lines)


def run_csv_sql_query(spark: SparkSession, root: str) -> DataFrame:
    return csv_sql_query(spark, Tables(spark, root).store_orders, scratch_path(spark, "orders_csv"))

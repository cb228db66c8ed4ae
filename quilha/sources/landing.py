"""Landed CSV files as Spark rows.

A landing area holds batch folders of CSV exports (``<area>/batch_NNN/File.csv``).
Files are handled as their physical lines ``(path, line_number, line)``; from
there everything is DataFrame work:

* a quote opens a cell only as its first character; anywhere else outside a
  quoted cell it is text (``3" pipe``);
* a line continues the previous record when a quoted cell is open at its start,
  found in blocks of lines so one huge file never sits in one task;
* blank lines outside quotes are skipped;
* records are numbered per file, the first being the header;
* a record is split into cells by one forward pass of a regular expression, and
  quoted cells lose their quotes and un-double inner quotes.

Only ``.csv`` names (case-sensitive) are CSV tables; ``X.CSV`` and ``.txt``
files are left out.  The table a file loads into is its name without
``.csv``, lower-cased.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quilha.functions.kinds import NULL_TOKENS

# A cell's opening quote and the text up to its closing quote.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
# Complete cells, then a quoted cell that the line doesn't close.
ENDS_OPEN = rf'\A(?:(?:{QUOTED}"[^,]*+|[^",][^,]*+|),)*+{QUOTED}\z'
# A comma and the cell after it; a cell still open at the end of its file ends there.
NEXT_CELL = rf',({QUOTED}(?:"[^,]*+|\z)|[^,]*+)'
LINE_BLOCK = 1 << 16


def file_columns(path: Column | str = "path") -> list[Column]:
    """``folder``, ``file_name`` and ``table_name`` derived from a file path."""
    p = F.col(path) if isinstance(path, str) else path
    name = F.regexp_extract(p, r"([^/]*)$", 1)
    return [
        F.regexp_extract(p, r"^(.*)/[^/]*$", 1).alias("folder"),
        name.alias("file_name"),
        F.lower(F.replace(name, F.lit(".csv"), F.lit(""))).alias("table_name"),
    ]


def is_csv_name(file_name: Column | str) -> Column:
    return F.col(file_name).endswith(".csv") if isinstance(file_name, str) else file_name.endswith(".csv")


def text_lines(files: DataFrame, root: str) -> DataFrame:
    """``(path, split_start, line)`` of a text source read line by line, for :func:`number_lines`.

    ``path`` is relative to ``root``; ``split_start`` is where the part of the
    file that one task reads begins.
    """
    relative = F.regexp_replace(
        F.col("_metadata.file_path"), r"^.*?" + re.escape(root.rstrip("/").split("://")[-1]) + "/", ""
    )
    return files.select(
        relative.alias("path"), F.col("_metadata.file_block_start").alias("split_start"), F.col("value").alias("line")
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``(path, line_number, line)`` from lines that carry the start of their file split.

    Large files are read in splits by many tasks.  Lines are counted per split,
    and each split starts where the ones before it in the file end.
    """
    placed = lines.withColumn("_at", F.monotonically_increasing_id())
    splits = placed.groupBy("path", "split_start").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    number = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return placed.join(offsets, ["path", "split_start"]).select("path", number.alias("line_number"), "line")


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of every file under a landing folder: ``(path, line_number, line)``.

    ``path`` is relative to ``folder``.  Raises ``FileNotFoundError`` when the
    folder does not exist.
    """
    try:
        files = spark.read.option("recursiveFileLookup", True).text(folder)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            raise FileNotFoundError(folder) from error
        raise
    return number_lines(text_lines(files, folder))


def csv_lines(lines: DataFrame) -> DataFrame:
    """Lines of ``.csv`` files only, with folder, file and table names."""
    named = lines.select("path", "line_number", "line", *file_columns("path"))
    return named.where(is_csv_name("file_name"))


def _track_quotes(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Adds ``_known`` and ``_flips``, which give the quote state before each row.

    ``_if_closed`` and ``_if_open`` say whether a quoted cell is open after a row
    that starts outside or inside one.  Rows where both agree settle the state;
    the others keep it or flip it.  See :func:`_open_before`.
    """
    window = Window.partitionBy(*keys).orderBy(order)
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    flip = (F.col("_if_closed") & ~F.col("_if_open")).cast("int")
    settled = F.when(F.col("_if_closed") == F.col("_if_open"), F.col("_if_closed").cast("int") + F.col("_flips"))
    return (
        rows.withColumn("_flips", F.coalesce(F.sum(flip).over(before), F.lit(0)))
        .withColumn("_settled", settled)
        .withColumn("_known", F.last("_settled", ignorenulls=True).over(before))
        .drop("_settled")
    )


def _open_before(start: int) -> Column:
    """Whether a quoted cell is open before a row, if ``start`` (0 or 1) held before the first."""
    return (F.coalesce(F.col("_known"), F.lit(start)) + F.col("_flips")) % 2 == 1


def classify_lines(lines: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """Adds ``continues`` (inside a quoted cell), ``blank`` and ``record_no``.

    ``record_no`` numbers the records of a file from 1 (the header); a
    continuation line carries the number of the record it belongs to.

    Each block of lines is worked out for both states it may start in; the
    short table of blocks then tells which one holds.
    """
    has_quote = F.coalesce(F.contains("line", F.lit('"')), F.lit(False))
    judged = (
        lines.withColumn("_block", F.floor(F.col("line_number") / block))
        .withColumn("_if_closed", has_quote & F.col("line").rlike(ENDS_OPEN))
        .withColumn("_if_open", ~has_quote | F.concat(F.lit('"'), "line").rlike(ENDS_OPEN))
    )
    upto = Window.partitionBy("path", "_block").orderBy("line_number").rowsBetween(Window.unboundedPreceding, 0)
    tracked = _track_quotes(judged, ["path", "_block"], "line_number")
    for start in (0, 1):
        begins = ~_open_before(start) & (F.col("line") != "")
        after = F.when(_open_before(start), F.col("_if_open")).otherwise(F.col("_if_closed"))
        tracked = tracked.withColumn(f"_records{start}", F.count_if(begins).over(upto)).withColumn(f"_after{start}", after)
    blocks = tracked.groupBy("path", "_block").agg(
        F.max_by("_after0", "line_number").alias("_if_closed"),
        F.max_by("_after1", "line_number").alias("_if_open"),
        F.max("_records0").alias("_n0"),
        F.max("_records1").alias("_n1"),
    )
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        _track_quotes(blocks, ["path"], "_block")
        .withColumn("_starts_open", _open_before(0))
        .withColumn("_n", F.when(F.col("_starts_open"), F.col("_n1")).otherwise(F.col("_n0")))
        .select("path", "_block", "_starts_open", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    )
    continues = F.when(F.col("_starts_open"), _open_before(1)).otherwise(_open_before(0))
    within = F.when(F.col("_starts_open"), F.col("_records1")).otherwise(F.col("_records0"))
    return tracked.join(starts, ["path", "_block"]).select(
        *lines.columns,
        continues.alias("continues"),
        (~continues & (F.col("line") == "")).alias("blank"),
        (F.col("_earlier") + within).alias("record_no"),
    )


def split_cells(record: Column) -> Column:
    """Cells of one CSV record, quotes removed and doubled quotes restored."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(NEXT_CELL), F.lit(1))

    def unquote(cell: Column) -> Column:
        quoted = F.regexp_extract(cell, rf"\A{QUOTED}", 0)
        inner = F.replace(F.substring(quoted, 2, 1 << 30), F.lit('""'), F.lit('"'))
        # Text between the closing quote and the next comma belongs to the cell.
        rest = cell.substr(F.length(quoted) + 2, F.length(cell))
        return F.when(cell.startswith('"'), F.concat(inner, rest)).otherwise(cell)

    return F.transform(raw, unquote)


def assemble_records(classified: DataFrame) -> DataFrame:
    """Records from classified lines (see :func:`classify_lines`)."""
    kept = classified.where(~F.col("blank") & (F.col("record_no") > 0))
    records = kept.groupBy("path", "folder", "file_name", "table_name", "record_no").agg(
        F.min("line_number").alias("first_line"),
        F.count(F.lit(1)).alias("physical_lines"),
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("line_number", "line"))), lambda x: x["line"]),
            "\n",
        ).alias("text"),
    )
    return records.withColumn("cells", split_cells(F.col("text"))).drop("text")


def csv_records(lines: DataFrame, block: int = LINE_BLOCK, last_record: int | None = None) -> DataFrame:
    """One row per CSV record of every ``.csv`` file.

    Columns: ``path, folder, file_name, table_name, record_no`` (1 = header),
    ``first_line``, ``physical_lines`` and ``cells`` (array of strings).
    Records spanning several lines are assembled by a group on
    ``(path, record_no)``; single-line records are the norm, so the groups
    stay tiny.  ``last_record`` keeps only the records numbered up to it, so a
    sample of a huge file is assembled without touching the rest.
    """
    classified = classify_lines(csv_lines(lines), block)
    if last_record is not None:
        classified = classified.where(F.col("record_no") <= last_record)
    return assemble_records(classified)


def headers(records: DataFrame) -> DataFrame:
    """Header columns per file: ``(path, folder, table_name, ordinal, column_name)``."""
    head = records.where(F.col("record_no") == 1)
    return head.select(
        "path", "folder", "file_name", "table_name", F.posexplode("cells").alias("_pos", "column_name")
    ).select(
        "path", "folder", "file_name", "table_name",
        (F.col("_pos") + 1).cast("int").alias("ordinal"), "column_name",
    )


def data_cells(records: DataFrame, sample: int | None = None) -> DataFrame:
    """Data cells bound to their header column: ``(path, record_no, ordinal, column_name, value)``.

    Cells past the header are dropped; short records simply have fewer cells.
    ``sample`` keeps the first ``sample`` data records of each file.
    """
    data = records.where(F.col("record_no") > 1)
    if sample is not None:
        data = data.where(F.col("record_no") <= sample + 1)
    head = records.where(F.col("record_no") == 1).select("path", F.col("cells").alias("_header"))
    # One row per file: broadcast, so that the records of a large file stay in many tasks.
    cells = data.join(F.broadcast(head), "path").select(
        "path", "record_no", "_header", F.posexplode("cells").alias("_pos", "value")
    )
    return cells.where(F.col("_pos") < F.size("_header")).select(
        "path",
        "record_no",
        (F.col("_pos") + 1).cast("int").alias("ordinal"),
        F.col("_header")[F.col("_pos")].alias("column_name"),
        "value",
    )


def null_token(value: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True for an empty cell or one of the null tokens, matched exactly."""
    return value.isNull() | (value == "") | value.isin(*tokens)

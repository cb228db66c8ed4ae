"""Randomised checks: CSV parsing against Python's csv module, cell kinds against
Python's parsers, and physical plans free of cartesian joins and row-wise Python."""

from __future__ import annotations

import contextlib
import csv
import io
import random

import pytest

from quilha.functions.kinds import cell_kind
from quilha.sources.landing import csv_records
from tests import landing_reference as ref

ALPHABET = ['a', 'b', ' ', ',', '"', '\n', '1', '0', '-', ':', '.', 'é', 'e', '_', '+']


def _random_cell(rng: random.Random) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 8)))


def _random_file(rng: random.Random, stray: float = 0.0) -> str:
    """A made-up CSV file; with ``stray``, some lines hold misplaced and unclosed quotes."""
    width = rng.randint(1, 5)
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerow([f"c{i}" for i in range(width)])
    for _ in range(rng.randint(0, 12)):
        row = [_random_cell(rng) for _ in range(width + rng.choice([-1, 0, 0, 0, 1]))]
        if row:
            writer.writerow(row)
        if rng.random() < 0.1:
            buffer.write("\n")
        if rng.random() < stray:
            buffer.write(_random_cell(rng) + "\n")
    return buffer.getvalue().rstrip("\n")


def test_parser_matches_python_csv_on_random_files(spark):
    # Made-up files: random cells with quotes, commas and line breaks.
    rng = random.Random(20270109)
    files = {f"landing/b{i % 3}/t{i}.csv": _random_file(rng, (i % 2) * 0.4) for i in range(240)}
    rows = [
        (path, n + 1, line) for path, text in files.items() for n, line in enumerate(text.split("\n"))
    ]
    lines = spark.createDataFrame(rows, "path string, line_number long, line string")
    got = {(r.path, r.record_no): list(r.cells) for r in csv_records(lines, block=4).collect()}
    want = {}
    for path, text in files.items():
        for i, record in enumerate(ref.records(text), 1):
            want[(path, i)] = record
    assert got == want


def test_cell_kinds_match_python_on_random_values(spark):
    rng = random.Random(7)
    pieces = ["1", "0", "07", "+", "-", "_", ".", "e", "E", "nan", "inf", " ", "2026", "-01", "-1", "-31",
              " 12", ":5", ":59", ":60", "T", "x", "1e3", "2024-02-29", "2023-02-29"]
    values = sorted({"".join(rng.choice(pieces) for _ in range(rng.randint(1, 4))) for _ in range(3000)})
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.k for r in df.select("v", cell_kind(df.v).alias("k")).collect()}
    mismatches = {v: (got[v], ref.python_kind(v)) for v in values if got[v] != ref.python_kind(v)}
    assert mismatches == {}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PLANNED = [
    ("weekday", "run_weekday_sales"),
    ("weekday", "run_clean_weekday_sales"),
    ("customers", "run_elite_categories"),
    ("customers", "run_customer_profile"),
    ("customers", "run_customer_dedup"),
    ("forecast", "run_forecast_summary"),
    ("forecast", "run_learned_demand_forecast"),
    ("recommend", "run_item_cosine_all_pairs"),
    ("recommend", "run_similar_to_named_product"),
    ("recommend", "run_user_item_matrix"),
    ("profile", "run_order_total_median_skew"),
    ("profile", "run_null_profile"),
    ("profile", "run_referential_integrity"),
    ("profile", "run_duplicate_profile"),
    ("profile", "run_validation_row_total"),
    ("silver", "run_order_total_outliers"),
    ("silver", "run_best_sellers"),
    ("silver", "run_product_margin"),
    ("catalogue", "run_root_category_sales"),
    ("ingest", "run_infer_schema"),
    ("ingest", "run_csv_shape_profile"),
    ("payments", "run_payment_reconciliation"),
]


@pytest.mark.parametrize("module,function", PLANNED)
def test_plans_have_no_cartesian_joins_or_row_python(spark, sf0001, module, function):
    import importlib

    run = getattr(importlib.import_module(f"quilha.plans.{module}"), function)
    plan = _plan(run(spark, sf0001))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, f"{function}: {banned}"


def test_scans_prune_columns_and_push_filters(spark, sf0001):
    from quilha.plans.weekday import run_weekday_sales

    plan = _plan(run_weekday_sales(spark, sf0001))
    assert "PushedFilters: [IsNotNull(channel), EqualTo(channel,pos)]" in plan
    assert "ReadSchema: struct<channel:string,total:decimal(18,2),created_at:timestamp_ntz>" in plan


def _python_shape(text: str) -> dict:
    """Shape counts of one file with Python's csv module, tracking physical lines."""
    lines = text.split("\n")
    reader = csv.reader(io.StringIO(text))
    records, spans = [], []
    last = 0
    for row in reader:
        spans.append(reader.line_num - last)
        last = reader.line_num
        records.append(row)
    blanks = sum(1 for r, span in zip(records, spans) if r == [])
    kept = [(r, s) for r, s in zip(records, spans) if r != []]
    header, data = kept[0][0], kept[1:]
    tokens = ref.TOKENS
    return {
        "records": len(data),
        "short_records": sum(len(r) < len(header) for r, _ in data),
        "long_records": sum(len(r) > len(header) for r, _ in data),
        "multiline_records": sum(s > 1 for _, s in data),
        "blank_lines": blanks,
        "empty_cells": sum(c == "" for r, _ in data for c in r),
        "token_cells": sum(c in tokens for r, _ in data for c in r),
        "_lines": len(lines),
    }


def test_shape_profile_and_ddl_on_random_files(spark):
    from quilha.plans.ingest import csv_shape_profile, infer_folder_ddl

    # Made-up files: random cells, ragged rows, blank lines and null tokens.
    rng = random.Random(99)
    files = {}
    for i in range(40):
        text = _random_file(rng)
        extra = [rng.choice(["NA", "", "null", "x"]) for _ in range(3)]
        files[f"landing/b{i % 2}/f{i}.csv"] = text + "\n" + ",".join(extra)
    rows = [(p, n + 1, line) for p, t in files.items() for n, line in enumerate(t.split("\n"))]
    lines = spark.createDataFrame(rows, "path string, line_number long, line string")
    got = {(r.folder, r.file_name): r.asDict() for r in csv_shape_profile(lines).collect()}
    for path, text in files.items():
        folder, name = path.rsplit("/", 1)
        want = _python_shape(text)
        row = got[(folder, name)]
        for measure in ("records", "short_records", "long_records", "multiline_records", "blank_lines",
                        "empty_cells", "token_cells"):
            assert row[measure] == want[measure], (path, measure)
    ddl = {(r.folder, r.table_name): r.ddl for r in infer_folder_ddl(lines).collect()}
    for path, text in files.items():
        folder, name = path.rsplit("/", 1)
        columns = ref.infer(text)
        expected = f"CREATE TABLE {name[:-4].lower()} (\n" + ",\n".join(
            f"    {column} {kind}" for _, column, kind in columns
        ) + "\n);\n\n"
        assert ddl[(folder, name[:-4].lower())] == expected

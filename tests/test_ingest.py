"""Landing-area jobs checked against plain-Python parsing of the same files."""

from __future__ import annotations

import datetime as dt
import glob
import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from quilha.functions.kinds import cell_kind
from quilha.plans import ingest as I
from quilha.plans.profile import orders_profile
from tests import landing_reference as ref
from tests.helpers import assert_rows_match


@pytest.fixture(scope="module")
def landing(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    return lines, ref.files_from_lines(lines.toPandas())


def _csv_files(files):
    return {p: t for p, t in files.items() if p.endswith(".csv")}


def test_cell_kinds_follow_python_parsers(spark):
    values = [
        "007", "+5", "1_000", "9" * 44, " 12 ", "1", "1.0", "1e3", "nan", "inf", "-Infinity", ".5", "5.",
        "2026-1-5", "2026-01-05 1:2:3", "2026-01-05", "True", "1d", "1,5", "2026-02-30",
        "2026-01-05T01:02:03", "2026-01-05 01:02:03.5", "", "   ", "1__0", "_1", "0x10", "2026-13-01",
        "2024-02-29", "2023-02-29", "10:00", "abc", "-0", "1e", "e3", "2026-01-05 24:00:00",
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.k for r in df.select("v", cell_kind(df.v).alias("k")).collect()}
    assert got == {v: ref.python_kind(v) for v in values}


def test_fixture_type_resolution(spark):
    # Columns of a made-up file and the type each must resolve to.
    columns = {
        "a": (["007", "+5", "1_000", "1" * 44], "INTEGER"),
        "b": (["1", "1.0", "1e3", "nan", "inf"], "NUMERIC"),
        "c": (["2026-1-5"], "DATE"),
        "d": (["2026-01-05 1:2:3", "2026-01-05"], "TIMESTAMP"),
        "e": (["1", "1d"], "VARCHAR"),
        "f": (["", " "], "VARCHAR"),
        "g": (["1", "2026-01-05"], "DATE"),
        "h": (["1.5", "2026-01-05 01:02:03"], "NUMERIC"),
    }
    n = max(len(v) for v, _ in columns.values())
    header = ",".join(columns)
    body = [",".join(vals[i] if i < len(vals) else "" for vals, _ in columns.values()) for i in range(n)]
    lines = spark.createDataFrame(
        [("bronze/b1/T.csv", i + 1, line) for i, line in enumerate([header, *body])],
        "path string, line_number long, line string",
    )
    got = {r.column_name: r.type for r in I.infer_schema(lines).collect()}
    assert got == {name: want for name, (_, want) in columns.items()}


def test_sample_decides_and_full_scan_sees_all(spark):
    rows = ["id,ref"] + [f"{i},{i}" for i in range(1, 1001)] + ["1001,NF-1"]
    lines = spark.createDataFrame(
        [("b/batch_001/x.csv", i + 1, r) for i, r in enumerate(rows)], "path string, line_number long, line string"
    )
    assert {r.column_name: r.type for r in I.infer_schema(lines).collect()}["ref"] == "INTEGER"
    full = {r.column_name: (r.type, r.safe_type) for r in I.full_scan_schema(lines).collect()}
    assert full["ref"] == ("VARCHAR", "string") and full["id"] == ("INTEGER", "bigint")
    drift = I.schema_drift_report(lines).collect()
    assert [(r.column_name, r.sampled_type, r.full_type) for r in drift] == [("ref", "INTEGER", "VARCHAR")]


def test_infer_schema_matches_python(landing):
    lines, files = landing
    got = [(r.folder, r.table_name, r.ordinal, r.column_name, r.type) for r in I.infer_schema(lines).collect()]
    want = []
    for path, text in _csv_files(files).items():
        folder, name = path.rsplit("/", 1)
        for ordinal, column, kind in ref.infer(text):
            want.append((folder, name.replace(".csv", "").lower(), ordinal, column, kind))
    assert_rows_match(got, want)


def test_full_scan_matches_python(landing):
    lines, files = landing
    got = [(r.folder, r.table_name, r.ordinal, r.type) for r in I.full_scan_schema(lines).collect()]
    want = []
    for path, text in _csv_files(files).items():
        folder, name = path.rsplit("/", 1)
        for ordinal, _, kind in ref.infer(text, sample=None):
            want.append((folder, name.replace(".csv", "").lower(), ordinal, kind))
    assert_rows_match(got, want)


def test_classify_values_matches_python(landing):
    lines, files = landing
    got = {(r.path, r.column_name, r.value): r.kind for r in I.classify_values(lines).collect()}
    want = {}
    for path, text in _csv_files(files).items():
        rows = ref.records(text)
        header = rows[0]
        for row in rows[1:1001]:
            for i, value in enumerate(row[: len(header)]):
                want[(path, header[i], value)] = ref.python_kind(value)
    assert got == want


def test_csv_catalog_and_ddl(landing):
    lines, files = landing
    catalog = {(r.folder, r.file_name): (r.table_name, r.lines) for r in I.csv_catalog(lines).collect()}
    want = {
        tuple(p.rsplit("/", 1)): (p.rsplit("/", 1)[1].replace(".csv", "").lower(), t.count("\n") + 1)
        for p, t in _csv_files(files).items()
    }
    assert catalog == want
    ddl = {r.table_name: r.ddl for r in I.infer_folder_ddl(lines).collect()}
    header_only = [p for p, t in _csv_files(files).items() if len(ref.records(t)) == 1]
    for path in header_only:
        name = path.rsplit("/", 1)[1][:-4].lower()
        columns = ref.records(files[path])[0]
        assert ddl[name] == (
            f"CREATE TABLE {name} (\n" + ",\n".join(f"    {c} VARCHAR" for c in columns) + "\n);\n\n"
        )


def test_csv_shape_profile_matches_python(landing):
    lines, files = landing
    got = {(r.folder, r.file_name): r for r in I.csv_shape_profile(lines).collect()}
    for path, text in _csv_files(files).items():
        rows = ref.records(text)
        header, data = rows[0], rows[1:]
        row = got[tuple(path.rsplit("/", 1))]
        assert row.records == len(data)
        assert row.short_records == sum(len(r) < len(header) for r in data)
        assert row.long_records == sum(len(r) > len(header) for r in data)
        assert row.empty_cells == sum(c == "" for r in data for c in r)
        assert row.token_cells == sum(c in ref.TOKENS for r in data for c in r)


def test_load_bronze_appends_and_reload_replaces(spark, landing, workdir):
    lines, files = landing
    first = {(r.folder, r.table_name): r.rows for r in I.load_bronze(spark, lines, workdir).collect()}
    want = {
        (p.rsplit("/", 1)[0], p.rsplit("/", 1)[1][:-4].lower()): len(ref.records(t)) - 1
        for p, t in _csv_files(files).items()
    }
    assert first == want
    I.load_bronze(spark, lines, workdir)
    stored = spark.read.parquet(f"{workdir}/stock_movements")
    assert stored.count() == 2 * want[("bronze/batch_000", "stock_movements")]
    types = dict(stored.dtypes)
    assert types["id"] == "bigint" and types["quantity"] == "double" and types["reference_id"] == "string"
    invoices = dict(spark.read.parquet(f"{workdir}/fiscal_invoices").dtypes)
    assert invoices["nfe_access_key"] == "string"
    reloaded = {r.table_name: (r.rows, r.files) for r in I.reload_bronze_overwrite(spark, lines, workdir).collect()}
    again = {r.table_name: (r.rows, r.files) for r in I.reload_bronze_overwrite(spark, lines, workdir).collect()}
    assert reloaded == again
    assert spark.read.parquet(f"{workdir}/stock_movements").count() == reloaded["stock_movements"][0]


def test_csv_scan_binds_by_name(spark, landing):
    lines, files = landing
    rows = {r.id: r for r in I.csv_scan(lines).collect()}
    path = next(p for p in files if p.endswith("/stock_movements.csv"))
    data = ref.records(files[path])
    header = data[0]
    assert len(rows) == len({r[0] for r in data[1:]})
    for record in data[1:200]:
        cells = dict(zip(header, record))
        got = rows[int(cells["id"])]
        assert got.reference_id == (None if cells["reference_id"] in ref.TOKENS | {""} else cells["reference_id"])
        if cells["quantity"] not in ref.TOKENS | {""}:
            assert float(got.quantity) == float(cells["quantity"])
        if len(cells.get("occurred_at", "")) == 19:
            assert got.occurred_at == dt.datetime.strptime(cells["occurred_at"], "%Y-%m-%d %H:%M:%S")


def test_csv_sql_query_equals_profile(spark, sf001, workdir):
    orders = spark.read.parquet(f"{sf001}/store_orders.parquet")
    got = I.csv_sql_query(spark, orders, f"{workdir}/orders_csv").collect()[0]
    want = orders_profile(orders).collect()[0]
    assert got.rows == want.rows and got.first_at == want.first_at and got.last_at == want.last_at
    assert got.min_total == pytest.approx(float(want.min_total))
    assert got.max_total == pytest.approx(float(want.max_total))
    assert got.avg_total == pytest.approx(want.avg_total, rel=1e-9)


def test_silver_typed_landing_matches_python(spark, landing, workdir):
    lines, files = landing
    got = {r.table_name: r for r in I.silver_typed_landing(spark, lines, workdir).collect()}
    want = {}
    seen: dict[str, set] = {}
    for path in sorted(_csv_files(files)):
        table = path.rsplit("/", 1)[1][:-4].lower()
        rows = ref.records(files[path])
        header = rows[0]
        counts = want.setdefault(table, {"records": 0, "good": 0, "cell_count": 0, "bad_id": 0, "duplicate_id": 0})
        for r in rows[1:]:
            counts["records"] += 1
            if len(r) != len(header):
                counts["cell_count"] += 1
            elif header[0] == "id" and not r[0].strip().lstrip("+-").isdigit():
                counts["bad_id"] += 1
            elif header[0] == "id" and int(r[0]) in seen.setdefault(table, set()):
                counts["duplicate_id"] += 1
            else:
                if header[0] == "id":
                    seen[table].add(int(r[0]))
                counts["good"] += 1
    for table, counts in want.items():
        assert {k: getattr(got[table], k) for k in counts} == counts
    assert spark.read.parquet(f"{workdir}/quarantine").count() == sum(
        c["cell_count"] + c["bad_id"] + c["duplicate_id"] for c in want.values()
    )


def _write_files(root, files):
    import os

    for path, text in files.items():
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8") as handle:
            handle.write(text + "\n")


def test_landing_folder_reader_round_trip(spark, landing, workdir):
    from quilha.sources.landing import read_landing_folder

    lines, files = landing
    _write_files(workdir, files)
    read = read_landing_folder(spark, f"{workdir}/bronze")
    got = sorted((r.path, r.line_number, r.line) for r in read.collect())
    want = sorted(("/".join(r.path.split("/")[1:]), r.line_number, r.line) for r in lines.collect())
    assert got == want
    with pytest.raises(FileNotFoundError):
        read_landing_folder(spark, f"{workdir}/missing")


def test_cli_writes_ddl_scripts(spark, landing, workdir):
    import glob

    from quilha.cli import main

    _, files = landing
    _write_files(workdir, files)
    assert main(["infer-ddl", "--landing", f"{workdir}/bronze", "--out", f"{workdir}/ddl"]) == 0
    scripts = glob.glob(f"{workdir}/ddl/folder=batch_000/*.txt")
    text = "".join(open(p, encoding="utf-8").read() for p in scripts)
    assert text.startswith("CREATE TABLE attributes (\n") and "CREATE TABLE stock_movements (" in text


def test_csv_catalog_matches_sql(spark, sf001, odd):
    from quilha.plans import reference_sql
    from tests.helpers import assert_matches_sql

    for root in (sf001, odd):
        assert_matches_sql(I.run_csv_catalog(spark, root), root, reference_sql("csv_catalog"))


def test_cli_streams_landed_files_once(spark, landing, workdir):
    from quilha.cli import main
    from quilha.streaming.landing import bronze_ingest_summary

    _, files = landing
    _write_files(workdir, files)
    args = ["stream-bronze", "--landing", f"{workdir}/bronze", "--target", f"{workdir}/lake",
            "--checkpoint", f"{workdir}/ckpt"]
    assert main(args) == 0
    assert main(args) == 0
    got = {r.table_name: (r.rows, r.files) for r in bronze_ingest_summary(spark, f"{workdir}/lake").collect()}
    want_rows = {
        p.rsplit("/", 1)[1][:-4].lower(): len(ref.records(t)) - 1 for p, t in _csv_files(files).items()
    }
    assert {t: rows for t, (rows, _) in got.items()} == want_rows
    assert all(n == 1 for _, n in got.values())


def _lines(spark, folder, rows):
    # Made-up file contents.
    lines = [(f"bronze/{folder}/notes.csv", i + 1, x) for i, x in enumerate(["id,code,price", *rows])]
    return spark.createDataFrame(lines, "path string, line_number long, line string")


def test_later_appends_lose_no_value(spark, workdir):
    I.load_bronze(spark, _lines(spark, "b1", ["1,10,2", "2,,3"]), workdir)
    I.load_bronze(spark, _lines(spark, "b2", ["3,NF-77,2.5", "4,0044,1"]), workdir)
    I.load_bronze(spark, _lines(spark, "b3", ["5,12,7"]), workdir)
    table = spark.read.parquet(f"{workdir}/notes")
    assert dict(table.dtypes) == {"id": "bigint", "code": "string", "price": "double"}
    assert sorted((r.id, r.code, r.price) for r in table.collect()) == [
        (1, "10", 2.0), (2, None, 3.0), (3, "NF-77", 2.5), (4, "0044", 1.0), (5, "12", 7.0),
    ]


LOADS = [
    ["1,10,2", "2,,3"],
    ["3,,", "4,NA,"],
    ["5,1.50,2.50", "6,+7,1e3"],
    ["7,0012,2025-3-20", "8,NF-7,"],
    ["9,3,1"],
]


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5])
def test_loads_apart_equal_one_load(spark, workdir, count):
    """After every load the table has the values and types of one load of all files so far."""
    parts = [_lines(spark, f"b{i}", rows) for i, rows in enumerate(LOADS[:count])]
    for part in parts:
        I.load_bronze(spark, part, f"{workdir}/apart")
    I.load_bronze(spark, reduce(DataFrame.unionAll, parts), f"{workdir}/once")
    apart, once = (spark.read.parquet(f"{workdir}/{x}/notes") for x in ("apart", "once"))
    assert apart.dtypes == once.dtypes
    assert_rows_match(apart.collect(), once.collect())


def test_interrupted_rewrite_is_made_up_for(spark, workdir):
    I.load_bronze(spark, _lines(spark, "b1", ["1,10,2"]), workdir)
    os.remove(f"{workdir}/notes/_SUCCESS")  # as if a rewrite had stopped halfway
    for path in glob.glob(f"{workdir}/notes/*.parquet"):
        os.remove(path)
    I.load_bronze(spark, _lines(spark, "b2", ["2,11,3"]), workdir)
    assert sorted(r.id for r in spark.read.parquet(f"{workdir}/notes").collect()) == [1, 2]


def test_load_into_a_table_made_elsewhere(spark, workdir):
    spark.createDataFrame([(1, None, 2.5)], "id long, code long, price double").write.parquet(f"{workdir}/notes")
    I.load_bronze(spark, _lines(spark, "b1", ["2,A7,3"]), workdir)
    table = spark.read.parquet(f"{workdir}/notes")
    assert sorted(tuple(r) for r in table.collect()) == [(1, None, 2.5), (2, "A7", 3.0)]


def test_exported_csv_keeps_spaces_and_quotes(spark, workdir):
    rows = [(1, " pos"), (2, "ecommerce "), (3, 'say "hi", twice'), (4, None)]
    target = f"{workdir}/orders_csv"
    I.export_orders_csv(spark.createDataFrame(rows, "id int, channel string"), target)
    found = I.csv_sql(spark, target, "SELECT id, channel FROM {view}", view="exported")
    assert sorted(tuple(r) for r in found.collect()) == rows


@pytest.fixture()
def one_large_file(spark):
    """Lines of one made-up file; joins and partitions stay as planned, whatever their size."""
    kept = {c: spark.conf.get(c) for c in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [("b/stock_movements.csv", 1, "id,quantity")]
    rows += [("b/stock_movements.csv", i, f"{i},{i}.5") for i in range(2, 402)]
    yield spark.createDataFrame(rows, "path string, line_number long, line string")
    for name, value in kept.items():
        spark.conf.set(name, value)


def test_records_of_a_large_file_are_typed_by_many_tasks(one_large_file):
    records = I.csv_records(one_large_file)
    table = I.typed_table(records, "stock_movements", [("id", "bigint"), ("quantity", "double")])
    found = table.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted((r.id, r.quantity) for r in found) == [(i, i + 0.5) for i in range(2, 402)]
    assert len({r.task for r in found}) > 1
    assert len({r.task for r in I.data_cells(records).selectExpr("spark_partition_id() AS task").collect()}) > 1


def test_a_large_file_is_scanned_by_many_tasks(one_large_file):
    found = I.csv_scan(one_large_file).selectExpr("id", "spark_partition_id() AS task").collect()
    assert sorted(r.id for r in found) == list(range(2, 402)) and len({r.task for r in found}) > 1

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quilha.cli import main
from quilha.plans import gold, ingest, warehouse
from quilha.sources.tables import Tables
from tests.helpers import assert_rows_match, duck_rows
from tests.landing_reference import files_from_lines, records


def test_all_layers_are_written_and_a_rerun_changes_nothing(spark, odd, workdir):
    rows = warehouse.refresh_warehouse(Tables(spark, odd), workdir).collect()
    got = {(r.layer, r.table_name): (r.rows, r.amount) for r in rows}
    assert len(got) == len(rows)

    landed = {}
    for path, text in files_from_lines(pd.read_parquet(f"{odd}/landing_lines.parquet")).items():
        name = path.rpartition("/")[2]
        if name.endswith(".csv"):
            landed[name[:-4].lower()] = landed.get(name[:-4].lower(), 0) + max(0, len(records(text)) - 1)
    assert {name: value for (layer, name), value in got.items() if layer == "bronze"} == {name: (n, None) for name, n in landed.items()}

    lines = duck_rows(odd, "SELECT count(*), sum(line_total) FROM (SELECT DISTINCT ON (id) * FROM order_items)")[0]
    assert got["silver", "order_items"] == got["gold", "sales"] == lines
    current = "SELECT total FROM store_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1"
    assert got["silver", "orders"] == duck_rows(odd, f"SELECT count(*), sum(total) FROM ({current})")[0]
    assert got["gold", "order_ledger"][1] == duck_rows(odd, "SELECT sum(amount) FROM payments WHERE status = 'approved' AND order_id IS NOT NULL")[0][0]
    assert got["gold", "products"] == (duck_rows(odd, "SELECT count(*) + 1 FROM products")[0][0], None)

    assert main(["refresh", "--tables", odd, "--target", workdir]) == 0
    again = [warehouse._stored_rows(spark, workdir, *key).first() for key in got]
    assert {(r.layer, r.table_name): (r.rows, r.amount) for r in again} == got


def test_landed_files_are_parsed_once(spark, odd, workdir, monkeypatch):
    parsed = []
    parse = ingest.csv_records
    for module in (ingest, gold):
        monkeypatch.setattr(module, "csv_records", lambda lines, *args, **kwargs: parsed.append(1) or parse(lines, *args, **kwargs))
    tables = Tables(spark, odd)
    warehouse.refresh_warehouse(tables, workdir)
    assert len(parsed) == 1
    ledger = gold.order_ledger(tables.store_orders, tables.payments, tables.landing_lines)
    stored = spark.read.parquet(f"{workdir}/gold/order_ledger").select(*ledger.columns)
    assert_rows_match(stored.collect(), ledger.collect())


def test_a_failed_check_keeps_the_earlier_gold_tables(spark, odd, workdir, monkeypatch):
    spark.range(3).write.parquet(f"{workdir}/gold/sales")
    build = warehouse.write_star_schema

    def doubling_lines(tables, target):
        build(tables, target)
        spark.read.parquet(f"{target}/fact_sales").limit(5).write.mode("append").parquet(f"{target}/fact_sales")

    monkeypatch.setattr(warehouse, "write_star_schema", doubling_lines)
    with pytest.raises(warehouse.FailedCheck):
        warehouse.refresh_warehouse(Tables(spark, odd), workdir)
    assert spark.read.parquet(f"{workdir}/gold/sales").count() == 3


def test_keys_must_stand_once_in_their_dimension(spark):
    sales = spark.sql("SELECT 1L AS customer_key, 1L AS product_key, DATE'2026-01-01' AS sale_date, 1.5 AS line_total")
    gold = {"sales": sales, **{name: sales.select(key) for name, key in warehouse.KEYS.items()}}
    warehouse.check_gold(gold, sales)
    for wrong in (gold["products"].unionAll(gold["products"]), gold["products"].where(F.lit(False))):
        with pytest.raises(warehouse.FailedCheck, match="product_key"):
            warehouse.check_gold(gold | {"products": wrong}, sales)

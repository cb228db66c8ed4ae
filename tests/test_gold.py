"""Gold and silver tables for reporting, against SQL and hand-worked rows."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest

from quilha.plans import catalogue, customers, dictionary, gold, reference_sql, weekday
from quilha.sources.tables import Tables
from tests.helpers import assert_matches_sql, assert_rows_match, duck_rows
from tests.landing_reference import TOKENS, files_from_lines, records
from tests.tables import frame, item, order

JOBS = {
    "sales_star_schema": gold.run_sales_star_schema,
    "customer_master": customers.run_customer_master,
    "repeat_purchase_rate": customers.run_repeat_purchase_rate,
    "location_weekday_sales": weekday.run_location_weekday_sales,
    "category_monthly_demand": catalogue.run_category_monthly_demand,
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, sf001, odd, name):
    for root in (sf001, odd):
        assert_matches_sql(JOBS[name](spark, root), root, reference_sql(name))


def test_star_schema_is_whole(spark, odd, workdir):
    facts = gold.write_star_schema(Tables(spark, odd), workdir)
    for dimension, key in (("dim_date", "sale_date"), ("dim_customer", "customer_key"), ("dim_product", "product_key")):
        members = spark.read.parquet(f"{workdir}/{dimension}")
        assert members.groupBy(key).count().where("count > 1").isEmpty()
        assert facts.where(f"{key} is not null").join(members, key, "left_anti").isEmpty()
    want = duck_rows(odd, "SELECT count(*), sum(quantity), sum(line_total) FROM (SELECT DISTINCT ON (id) * FROM order_items)")
    assert_rows_match(facts.selectExpr("count(*)", "sum(quantity)", "sum(line_total)").collect(), want)


def landed(root: str, table: str) -> list[dict]:
    """Data records of every landed file of one table, null tokens as None."""
    files = files_from_lines(pd.read_parquet(f"{root}/landing_lines.parquet"))
    rows = []
    for path, text in sorted(files.items()):
        if path.endswith(".csv") and path.rsplit("/", 1)[1][:-4].lower() == table:
            header, *data = records(text)
            rows += [{k: None if v in TOKENS | {""} else v for k, v in zip(header, r)} for r in data]
    return rows


def test_ledger_counts_every_source_once(spark, sf001, odd):
    for root in (sf001, odd):
        sums = defaultdict(lambda: [Decimal(0)] * 3)
        payments = pd.read_parquet(f"{root}/payments.parquet", columns=["order_id", "status", "amount"]).itertuples(index=False)
        sources = [
            (payments, "approved"),
            (((r.get("order_id"), r.get("status"), r.get("total_amount")) for r in landed(root, "fiscal_invoices")), "authorized"),
            (((r.get("order_id"), r.get("status"), r.get("total_refund_amount")) for r in landed(root, "returns")), "refunded"),
        ]
        for place, (rows, counted) in enumerate(sources):
            for order_id, status, amount in rows:
                if order_id is not None and not pd.isna(order_id):
                    known = status == counted and not pd.isna(amount)
                    own = sums[int(order_id)]
                    sums[int(order_id)] = [v + (Decimal(str(amount)) if known and i == place else 0) for i, v in enumerate(own)]
        orders = pd.read_parquet(f"{root}/store_orders.parquet").sort_values("updated_at").groupby("id").tail(1).set_index("id")
        got = {r.order_id: r for r in gold.run_order_ledger(spark, root).collect()}
        assert set(got) == set(sums) | set(orders.index)
        for key, row in got.items():
            assert [row.paid, row.invoiced, row.refunded] == sums[key]
            status, total = (orders.at[key, "status"], orders.at[key, "total"]) if key in orders.index else (None, None)
            assert (row.status, row.order_total) == (status, total)


def test_replenishment(spark):
    products = frame(spark, "products", [{"id": i, "name": "p", "category_id": 1} for i in (1, 2, 3, 4)])
    variants = frame(spark, "product_variants", [{"id": 10, "product_id": 1}, {"id": 11, "product_id": 1}, {"id": 20, "product_id": 2}, {"id": 30, "product_id": 3}])
    months = [(1, 10, "2025-12", 9), (2, 10, "2026-01", 4), (3, 11, "2026-02", 4), (4, 10, "2026-03", 5), (5, 10, "2026-04", 99),
              (6, 20, "2026-01", 6), (7, 30, "2026-02", 8)]
    orders = frame(spark, "store_orders", [order(i, 1, "1.00", f"{m}-05 10:00:00") for i, _, m, _ in months])
    items = frame(spark, "order_items", [item(i, i, v, n) for i, v, _, n in months])
    header = "id,product_variant_id,location_id,movement_type,quantity,occurred_at"
    # Made-up movements: repeated ids, one without quantity, one too late.
    moves = ["1,10,1,in,3,2026-01-01 10:00:00", "1,10,1,in,50,2026-01-01 10:00:00", "2,11,2,out,-1.5,2026-03-31 23:59:59",
             "3,10,1,in,70,2026-04-01 00:00:00", "4,20,1,in,NA,2026-01-01 10:00:00", "4,20,1,in,9,2026-01-01 10:00:00", "5,20,1,out,-2,2026-01-01 10:00:00"]
    lines = spark.createDataFrame([("b/stock_movements.csv", i + 1, x) for i, x in enumerate([header, *moves])], "path string, line_number long, line string")
    stock = gold.stock_on_hand(lines, variants, "2026-04-01")
    plan = gold.replenishment_plan(gold.sales_lines(orders, items, variants, products), products, stock)
    got = {r.product_id: (r.forecast and round(r.forecast, 6), r.on_hand, r.reorder) for r in plan.collect()}
    assert got == {1: (4.333333, Decimal("1.5"), 3), 2: (2.0, Decimal("-2"), 4), 3: (None, Decimal(0), None), 4: (None, Decimal(0), None)}


def test_replenishment_covers_the_catalogue(spark, sf001):
    rows = gold.run_replenishment_plan(spark, sf001).collect()
    assert len(rows) == duck_rows(sf001, "SELECT count(*) FROM products")[0][0]
    for r in rows:
        assert r.reorder == (None if r.forecast is None else max(0, math.ceil(round(r.forecast - float(r.on_hand), 6))))
    assert any(r.reorder for r in rows) and any(r.reorder == 0 for r in rows)


def text(value) -> str | None:
    if isinstance(value, pd.Timestamp):
        return value.strftime("%Y-%m-%d %H:%M:%S") + (f".{value.microsecond:06d}".rstrip("0") if value.microsecond else "")
    return str(value)


def test_dictionary_matches_pandas(spark, odd):
    got = {(r.table_name, r.position): r for r in dictionary.run_data_dictionary(spark, odd).collect()}
    count = 0
    for name in dictionary.TABLES:
        table = pd.read_parquet(f"{odd}/{name}.parquet", dtype_backend="pyarrow")
        for i, column in enumerate(table.columns):
            values = [v for v in table[column].tolist() if v is not None and not pd.isna(v)]
            row = got[(name, i + 1)]
            want = (column, len(table), len(table) - len(values), len(set(values)))
            assert (row.column_name, row.rows, row.nulls, row.distinct_values) == want
            assert (row.min_value, row.max_value) == ((text(min(values)), text(max(values))) if values else (None, None))
            count += 1
    assert len(got) == count
    empty = dictionary.data_dictionary({"t": spark.createDataFrame([], "a decimal(18,2), b timestamp_ntz")}).collect()
    assert sorted(tuple(r) for r in empty) == [("t", 1, "a", "decimal(18,2)", 0, 0, 0, None, None), ("t", 2, "b", "timestamp_ntz", 0, 0, 0, None, None)]

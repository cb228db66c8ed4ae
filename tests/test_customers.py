"""Customer analytics: hand-worked elite cohort and reference SQL on the tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from quilha.operators.sales import sales_lines
from quilha.plans import customers as C
from tests.tables import frame, identity_catalogue, item, order


@pytest.fixture()
def elite_tables(spark):
    # Categories A=1, B=2, C=3; products 10, 20, 30 in those categories.
    variants, products = identity_catalogue(spark, {10: ("pa", 1), 20: ("pb", 2), 30: ("pc", 3)})
    categories = frame(spark, "categories", [
        {"id": 1, "name": "A"}, {"id": 2, "name": "B"}, {"id": 3, "name": "C"},
    ])
    orders = frame(spark, "store_orders", [
        order(1, 1, "100.00"), order(2, 1, "500.00"),
        order(3, 2, "200.00"), order(4, 3, "200.00"), order(5, 4, "900.00"),
    ])
    items = frame(spark, "order_items", [
        item(1, 1, 10, 1), item(2, 1, 20, 2),
        item(3, 3, 10, 4), item(4, 3, 30, 2),
        item(5, 4, 20, 9), item(6, 4, 30, 9),
        item(7, 5, 10, 50),
    ])
    return orders, sales_lines(orders, items, variants, products), categories


def test_elite_cohort_fixture(elite_tables):
    orders, lines, _ = elite_tables
    got = C.elite_customers(orders, lines, min_categories=2, k=2).orderBy("rank").collect()
    assert [(r.rank, r.customer_id) for r in got] == [(1, 1), (2, 2)]
    assert got[0].revenue == Decimal("600.00") and got[0].frequency == 2
    assert got[0].avg_ticket == pytest.approx(300.0)


def test_elite_categories_fixture(elite_tables):
    orders, lines, categories = elite_tables
    got = C.elite_categories(orders, lines, categories, 2, 2, 10).orderBy("rank").collect()
    assert [(r.rank, r.category_name, r.units) for r in got] == [(1, "A", 5), (2, "B", 2), (3, "C", 2)]


def test_revenue_is_not_multiplied_by_items(elite_tables):
    orders, lines, _ = elite_tables
    metrics = {r.customer_id: r for r in C.customer_metrics(orders, lines).collect()}
    assert metrics[1].revenue == Decimal("600.00")
    assert metrics[4].categories == 1


def test_customer_dedup_digits(spark):
    # Invented tax ids for the test.
    customers = frame(spark, "customers", [
        {"id": 5, "tax_id": "123.456.789-01"}, {"id": 3, "tax_id": "12345678901"},
        {"id": 7, "tax_id": None}, {"id": 8, "tax_id": "--"}, {"id": 9, "tax_id": "00012"},
    ])
    got = {r.customer_id: (r.person_id, r.accounts) for r in C.customer_dedup(customers).collect()}
    assert got == {5: (3, 2), 3: (3, 2), 7: (7, 1), 8: (8, 1), 9: (9, 1)}


def test_dashboard_datasets(spark, sf001, workdir):
    from quilha.plans import forecast, marts, recommend, weekday
    from tests.helpers import assert_rows_match

    counts = {r.dataset: r.rows for r in marts.refresh_dashboard(spark, sf001, workdir).collect()}
    assert counts["weekday"] == 7 and counts["neighbours"] == 5 and counts["forecast"] == 3
    stored_weekday = spark.read.parquet(f"{workdir}/dashboard_weekday").collect()
    assert_rows_match(
        stored_weekday,
        weekday.run_weekday_sales(spark, sf001).select("weekday", "weekday_name", "avg_sales", "zero_days").collect(),
    )
    name = forecast.DEFAULT_PRODUCT_NAME
    assert_rows_match(
        spark.read.parquet(f"{workdir}/dashboard_forecast").collect(),
        forecast.run_pooled_name_forecast(spark, sf001).where(f"product_name = '{name}'").collect(),
    )
    assert_rows_match(
        spark.read.parquet(f"{workdir}/dashboard_neighbours").collect(),
        recommend.run_similar_to_named_product(spark, sf001).select("rank", "name", "score").collect(),
    )

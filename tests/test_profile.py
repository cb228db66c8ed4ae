"""Profiles, load validation and data-quality counts."""

from __future__ import annotations


import pytest
from quilha.plans import profile as P
from quilha.plans import reference_sql
from tests.helpers import assert_matches_sql, duck_rows
from tests.tables import frame, order


@pytest.mark.parametrize(
    "name",
    [
        "orders_profile",
        "order_total_median_skew",
        "null_profile",
        "table_counts",
        "validation_row_total",
        "referential_integrity",
        "duplicate_profile",
    ],
)
def test_matches_sql(spark, sf001, odd, name):
    run = getattr(P, f"run_{name}")
    for root in (sf001, odd):
        assert_matches_sql(run(spark, root), root, reference_sql(name))


def test_median_even_count_and_empty(spark):
    orders = frame(spark, "store_orders", [order(i, 1, t) for i, t in enumerate(["1.01", "1.02", None])])
    row = P.order_total_median_skew(orders).collect()[0]
    assert row.median_total == pytest.approx(1.015) and row.avg_total == pytest.approx(1.015)
    empty = P.order_total_median_skew(orders.where("total IS NULL")).collect()
    assert len(empty) == 1 and empty[0].median_total is None and empty[0].gap is None


def test_approx_median_within_rank_error(spark, sf001):
    approx = P.run_approx_order_total_median(spark, sf001).collect()[0]
    values = sorted(
        float(r[0]) for r in duck_rows(sf001, "SELECT total FROM store_orders WHERE total IS NOT NULL")
    )
    n = len(values)
    assert approx.n == n
    lo, hi = values[int(0.499 * (n - 1))], values[int(round(0.501 * (n - 1)))]
    assert lo <= approx.median_total <= hi


def test_approx_category_buyers_within_five_percent(spark, sf001):
    approx = {r.category_id: r for r in P.run_approx_category_buyers(spark, sf001).collect()}
    exact = dict(
        duck_rows(
            sf001,
            """SELECT p.category_id, COUNT(DISTINCT o.customer_id)
               FROM order_items i JOIN store_orders o ON o.id = i.order_id
               JOIN product_variants v ON v.id = i.product_variant_id
               JOIN products p ON p.id = v.product_id GROUP BY 1""",
        )
    )
    assert set(approx) == set(exact)
    for cat, n in exact.items():
        assert abs(approx[cat].approx_buyers - n) <= 0.05 * n


def test_duplicate_profile_counts_copies(spark):
    rows = [order(1, 1, "1.00"), order(1, 1, "1.00"), order(1, 1, "2.00", updated_at="2026-02-01 00:00:00"),
            order(2, None, None), order(2, None, None)]
    got = P.duplicate_profile({"t": frame(spark, "store_orders", rows)}).collect()[0]
    assert (got.rows, got.distinct_rows, got.repeated_rows, got.keys, got.conflicting_keys) == (5, 3, 2, 2, 1)

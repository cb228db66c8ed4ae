"""Recommendations per customer against SQL over all customers and products."""

from __future__ import annotations

import pytest

from quilha.plans import offers as O
from quilha.plans import reference_sql
from tests.helpers import assert_matches_sql, assert_rows_match


@pytest.mark.parametrize("purchases, cells", [(1_000_000, 4_000_000), (1500, 30_000)])
def test_matches_sql(spark, sf001, odd, monkeypatch, purchases, cells):
    """In one block and in many."""
    monkeypatch.setattr(O, "PURCHASES", purchases)
    monkeypatch.setattr(O, "CELLS", cells)
    for root in (sf001, odd):
        assert_matches_sql(O.run_customer_recommendations(spark, root), root, reference_sql("customer_recommendations"))


def test_ties_and_customers_without_offers(spark):
    # Customers 1 and 2 bought the same except for 12 and 13; 3 bought everything; 4 shares nothing.
    pairs = [(1, 10), (1, 11), (1, 12), (2, 10), (2, 11), (2, 13), (3, 10), (3, 11), (3, 12), (3, 13), (4, 99)]
    got = O.customer_recommendations(spark.createDataFrame(pairs, "customer_id long, product_id long")).collect()
    assert [(r.customer_id, r.rank, r.product_id) for r in sorted(got)] == [(1, 1, 13), (2, 1, 12)]
    assert_rows_match(O.customer_recommendations(spark.createDataFrame([], "customer_id long, product_id long")).collect(), [])

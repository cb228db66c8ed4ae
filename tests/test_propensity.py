"""The learned chance to buy: better than a flat guess, and blind to the future."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quilha.plans.propensity import purchase_propensity
from tests.conftest import data_dir
from tests.tables import frame, order


def _rows(df) -> dict:
    return {r.customer_id: (r.probability, r.bought) for r in df.collect()}


@pytest.mark.parametrize("size", ["odd", "sf0.01", "sf0.1"])
def test_beats_a_flat_guess(spark, size):
    orders = spark.read.parquet(os.path.join(data_dir(), size, "store_orders.parquet"))
    rows = _rows(purchase_propensity(orders)).values()
    share = sum(bought for _, bought in rows) / len(rows)
    error = sum((p - bought) ** 2 for p, bought in rows) / len(rows)
    print(size, len(rows), share * (1 - share), error)
    assert all(0 <= p <= 1 for p, _ in rows)
    assert error < 0.95 * share * (1 - share)


def test_only_known_history_counts(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/store_orders.parquet")
    whole = _rows(purchase_propensity(orders))
    known = orders.where("created_at < '2026-01-01' and updated_at < '2026-01-01'")
    shuffled = known.unionAll(known.limit(300)).orderBy(F.xxhash64("id"))
    past = _rows(purchase_propensity(shuffled))
    assert {c: p for c, (p, _) in whole.items()} == {c: p for c, (p, _) in past.items()}
    assert not any(bought for _, bought in past.values())
    bought = {r.customer_id for r in orders.where("created_at >= '2026-01-01' and created_at < '2026-04-01'").collect()}
    assert {c for c, (_, b) in whole.items() if b} == bought & set(whole)


def test_without_history(spark):
    few = frame(spark, "store_orders", [order(1, 5, "1.00", "2025-12-30 10:00:00"), order(2, 6, "1.00", "2026-01-02 10:00:00"),
                                        order(3, None, "1.00", "2025-12-30 10:00:00")])
    assert _rows(purchase_propensity(few)) == {5: (0.5, False)}
    assert _rows(purchase_propensity(few.limit(0))) == {}

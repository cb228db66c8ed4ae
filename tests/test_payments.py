"""Payment reconciliation against current order versions."""

from __future__ import annotations

from decimal import Decimal

from quilha.plans import reference_sql
from quilha.plans.payments import payment_reconciliation, run_payment_reconciliation
from tests.helpers import assert_matches_sql
from tests.tables import frame, order


def test_outcomes(spark):
    orders = frame(spark, "store_orders", [
        order(1, 1, "100.00"), order(2, 1, "100.00"), order(3, 1, "100.00"),
        order(4, 1, "100.00"), order(5, 1, None),
        order(1, 1, "120.00", updated_at="2026-02-01 00:00:00"),
    ])
    payments = frame(spark, "payments", [
        {"id": 1, "order_id": 1, "amount": Decimal("60.00"), "status": "approved"},
        {"id": 2, "order_id": 1, "amount": Decimal("60.00"), "status": " Approved"},
        {"id": 3, "order_id": 2, "amount": Decimal("100.00"), "status": "refused"},
        {"id": 4, "order_id": 3, "amount": Decimal("40.00"), "status": "approved"},
        {"id": 5, "order_id": 4, "amount": Decimal("150.00"), "status": "approved"},
        {"id": 6, "order_id": 99, "amount": Decimal("1.00"), "status": "approved"},
    ])
    got = {r.order_id: (r.attempts, r.outcome) for r in payment_reconciliation(orders, payments).collect()}
    assert got == {1: (2, "paid"), 2: (1, "unpaid"), 3: (1, "underpaid"), 4: (1, "overpaid"), 5: (0, "no_total")}


def test_matches_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches_sql(run_payment_reconciliation(spark, root), root, reference_sql("payment_reconciliation"))

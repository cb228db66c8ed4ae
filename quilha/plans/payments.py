"""Payments against orders: does every current order have approved payments
covering its total?

A payment row is one attempt; split payments share an order.  Only approved
attempts count as paid.  Payments are summed per order first (map-side
combined), then joined to the current order versions, so no order's attempts
are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quilha.functions.money import money_sum
from quilha.functions.text import standard_status
from quilha.operators.versions import latest_by_key
from quilha.sources.tables import Tables


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per current order: attempts, approved amount and the outcome.

    ``outcome`` is ``unpaid`` (no approved amount), ``paid`` (approved equals the
    total), ``underpaid`` or ``overpaid``, and ``no_total`` when the order has no
    total.  Columns: order_id, status, total, attempts, approved_amount,
    balance (total minus approved, null without both), outcome.
    """
    current = latest_by_key(orders.select("id", "status", "total", "updated_at"), "id", "updated_at")
    approved = standard_status("status") == "approved"
    per_order = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        money_sum(F.when(approved, F.col("amount"))).alias("approved_amount"),
    )
    joined = current.join(per_order, current["id"] == per_order["order_id"], "left")
    paid = F.col("approved_amount")
    total = F.col("total")
    outcome = (
        F.when(total.isNull(), "no_total")
        .when(paid.isNull(), "unpaid")
        .when(paid == total, "paid")
        .when(paid < total, "underpaid")
        .otherwise("overpaid")
    )
    return joined.select(
        F.col("id").alias("order_id"),
        "status",
        "total",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        "approved_amount",
        (total - paid).cast("decimal(28,2)").alias("balance"),
        outcome.alias("outcome"),
    )


def run_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return payment_reconciliation(t.store_orders, t.payments)

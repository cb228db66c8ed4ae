from decimal import Decimal

from quilha.plans import reference_sql
from quilha.plans.restatement import run_sales_restatement, sales_restatement
from tests.helpers import assert_matches_sql
from tests.tables import frame, order


def test_matches_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches_sql(run_sales_restatement(spark, root), root, reference_sql("sales_restatement"))


def test_later_versions_leave_earlier_months_alone(spark):
    rows = [
        order(1, 1, "10.00", "2026-01-05 10:00:00"),
        order(1, 1, "12.00", "2026-01-05 10:00:00", updated_at="2026-02-01 00:00:00"),
        order(1, 1, "12.00", "2026-01-05 10:00:00", updated_at="2026-03-02 09:00:00", status=" Refunded "),
        order(2, 1, None, "2026-01-31 23:59:59"),
        order(2, 1, None, "2026-01-31 23:59:59"),
        # Known before the month it was created in.
        order(3, 1, "5.00", "2026-03-01 00:00:00", updated_at="2026-02-28 10:00:00"),
    ]
    got = {(r.sale_month.month, r.known_month.month): (r.orders, r.revenue) for r in sales_restatement(frame(spark, "store_orders", rows)).collect()}
    assert got == {(1, 1): (2, Decimal(10)), (1, 2): (2, Decimal(12)), (1, 3): (1, Decimal(0)), (3, 3): (1, Decimal(5))}
    assert sales_restatement(frame(spark, "store_orders", [])).collect() == []

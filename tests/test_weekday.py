"""Weekday sales over a full calendar: hand-made fixture and reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T
from quilha.plans.weekday import (
    clean_weekday_sales,
    daily_calendar_sales,
    run_daily_calendar_sales,
    run_daily_sales,
    run_date_bounds,
    run_weekday_bias,
    run_weekday_sales,
    run_clean_weekday_sales,
    weekday_bias,
    weekday_sales,
)

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("total", T.DecimalType(18, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)


def _ts(day: str, hour: int = 10) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def calendar_orders(spark):
    rows = [
        (1, _ts("2026-01-04"), "pos", Decimal("5000.00"), "paid", _ts("2026-01-04")),
        (2, _ts("2026-01-05"), "pos", Decimal("100.00"), "paid", _ts("2026-01-05")),
        (3, _ts("2026-01-05", 11), "pos", Decimal("-100.00"), "paid", _ts("2026-01-05")),
        (4, _ts("2026-01-06"), "pos", None, "paid", _ts("2026-01-06")),
        (5, _ts("2026-01-31", 23), "pos", Decimal("0.10"), "paid", _ts("2026-01-31")),
        (6, _ts("2026-02-15"), "ecommerce", Decimal("999.00"), "paid", _ts("2026-02-15")),
        (7, _ts("2026-02-20"), "POS", Decimal("7.00"), "paid", _ts("2026-02-20")),
    ]
    return spark.createDataFrame(rows, CALENDAR_SCHEMA)


def test_calendar_fixture(spark):
    got = {r.weekday: r for r in weekday_sales(calendar_orders(spark)).collect()}
    assert sorted(got) == list(range(7))
    assert all(r.days == 4 for r in got.values())
    assert got[0].avg_sales == Decimal("1250.00") and got[0].zero_days == 3
    assert got[6].avg_sales == Decimal("0.03") and got[6].zero_days == 3
    assert got[0].weekday_name == "Domingo" and got[6].weekday_name == "Sábado"
    for wd in range(1, 6):
        assert got[wd].avg_sales == Decimal("0.00") and got[wd].zero_days == 4


def test_calendar_series_keeps_sum(spark):
    series = daily_calendar_sales(calendar_orders(spark)).collect()
    assert len(series) == 28
    assert sum(r.value for r in series) == Decimal("5000.10")
    assert sum(r.orders for r in series) == 5


def test_weekday_bias_fixture(spark):
    got = {r.weekday: r for r in weekday_bias(calendar_orders(spark)).collect()}
    assert got[0].calendar_avg == Decimal("1250.00") and got[0].sale_day_avg == Decimal("5000.00")
    assert got[1].sale_days == 1 and got[1].sale_day_avg == Decimal("0.00")
    assert got[2].sale_days == 1
    assert got[3].sale_days == 0 and got[3].sale_day_avg is None
    assert got[6].sale_day_avg == Decimal("0.10")


def test_no_store_orders_gives_no_rows(spark):
    only_web = calendar_orders(spark).where("channel = 'ecommerce'")
    assert weekday_sales(only_web).count() == 0


def test_clean_weekday_sales_uses_current_versions(spark):
    rows = [
        (1, _ts("2026-01-04"), "pos", Decimal("10.00"), "paid", _ts("2026-01-04")),
        (1, _ts("2026-01-04"), "pos", Decimal("10.00"), "cancelled", _ts("2026-01-09")),
        (2, _ts("2026-01-10"), " POS", Decimal("30.00"), "paid", _ts("2026-01-10")),
        (2, _ts("2026-01-10"), " POS", Decimal("30.00"), "paid", _ts("2026-01-10")),
        (3, _ts("2026-01-11"), "pos", Decimal("14.00"), " Refunded", _ts("2026-01-12")),
    ]
    got = clean_weekday_sales(spark.createDataFrame(rows, CALENDAR_SCHEMA)).collect()
    assert len(got) == 1 and got[0].weekday == 6 and got[0].avg_sales == Decimal("30.00")

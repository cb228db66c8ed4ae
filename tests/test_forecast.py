"""Demand forecast backtest: constructed series with known answers and reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from quilha.plans import forecast as FC


def monthly_lines(spark, series: dict[int, dict[str, int]]):
    """Sales lines with one line per product and month holding that month's units."""
    rows = []
    for product, months in series.items():
        for month, units in months.items():
            rows.append((product, f"product {product}", dt.datetime.fromisoformat(f"{month}-15 12:00:00"), units))
    return spark.createDataFrame(
        rows, "product_id long, product_name string, created_at timestamp_ntz, quantity long"
    )


@pytest.fixture()
def lines(spark):
    return monthly_lines(spark, {
        1: dict(zip(["2025-10", "2025-11", "2025-12", "2026-01", "2026-02", "2026-03"],
                    [17, 38, 21, 60, 44, 52])),
        2: {"2025-11": 6, "2026-02": 3, "2026-03": 9},
        3: {"2026-02": 5, "2026-03": 7},
        4: {"2026-05": 11},
        5: {"2026-01": 2, "2026-06": 100},
    })


def test_backtest_fixture(lines):
    got = {(r.product_id, r.month.isoformat()): r for r in FC.demand_forecast_backtest(lines).collect()}
    assert got[(1, "2026-01-01")].forecast == pytest.approx(76 / 3)
    assert got[(1, "2026-02-01")].forecast == pytest.approx(119 / 3)
    assert got[(1, "2026-03-01")].forecast == pytest.approx(125 / 3)
    assert got[(2, "2026-01-01")].forecast is None and got[(2, "2026-01-01")].actual == 0
    assert got[(2, "2026-02-01")].forecast == pytest.approx(2.0)
    assert got[(2, "2026-03-01")].forecast == pytest.approx(1.0)
    assert (3, "2026-01-01") not in got and got[(3, "2026-03-01")].forecast is None
    assert not any(k[0] == 4 for k in got)


def test_summary_fixture(lines):
    got = {r.product_id: r for r in FC.forecast_summary(lines).collect()}
    assert got[1].mae == pytest.approx(16.4444444) and got[1].forecast_total == 107
    assert got[2].mae == pytest.approx(4.5) and got[2].forecast_total == 3
    assert got[3].mae is None and got[3].forecast_total == 0 and got[3].test_months == 2
    assert 4 not in got


def test_later_months_never_change_earlier_forecasts(spark, lines):
    changed = monthly_lines(spark, {1: {"2025-10": 17, "2025-11": 38, "2025-12": 21,
                                        "2026-01": 60, "2026-02": 999, "2026-03": 52}})
    before = {r.month: r.forecast for r in FC.rolling_forecast_series(lines).where("product_id = 1").collect()}
    after = {r.month: r.forecast for r in FC.rolling_forecast_series(changed).collect()}
    assert before[dt.date(2026, 2, 1)] == after[dt.date(2026, 2, 1)]
    assert before[dt.date(2026, 3, 1)] != after[dt.date(2026, 3, 1)]


def test_filled_series_preserves_sum(lines):
    filled = FC.monthly_demand_filled(lines).where("product_id = 2").collect()
    assert [r.units for r in sorted(filled, key=lambda r: r.month)] == [6, 0, 0, 3, 9]


def test_named_product_forecast_has_rows(spark, sf001):
    assert FC.run_named_product_forecast(spark, sf001).count() == 3


def test_learned_forecast_beats_baseline_on_held_out_months(spark, sf001):
    got = FC.run_learned_demand_forecast(spark, sf001).toPandas().dropna(subset=["mae", "baseline_mae"])
    assert len(got) > 100
    assert got["mae"].mean() < got["baseline_mae"].mean()
    assert set(got["model"]) <= {
        "moving_average_3", "last_month", "moving_average_2", "moving_average_6",
        "moving_average_12", "same_month_last_year", "exponential_smoothing",
    }


def test_learned_candidates_match_brute_force(spark):
    import numpy as np

    months = [f"{y}-{m:02d}" for y in (2024, 2025) for m in range(1, 13)] + ["2026-01", "2026-02", "2026-03"]
    rng = np.random.default_rng(11)
    units = [int(u) for u in rng.integers(0, 20, len(months))]
    lines = monthly_lines(spark, {1: dict(zip(months, units))})
    series = FC.monthly_demand_filled(lines).withColumnRenamed("units", "actual")
    cands = FC._candidate_forecasts("product_id", "month", "actual")
    rows = series.select("month", "actual", *[c.alias(n) for n, c in cands.items()]).orderBy("month").collect()
    x = np.array(units, dtype=float)
    for t, row in enumerate(rows):
        if t >= 12:
            assert row.moving_average_12 == pytest.approx(x[t - 12:t].mean())
            assert row.same_month_last_year == pytest.approx(x[t - 12])
        if t >= 3:
            assert row.moving_average_3 == pytest.approx(x[t - 3:t].mean())
            hist = x[max(0, t - 12):t]
            w = 0.5 ** np.arange(len(hist))[::-1]
            assert row.exponential_smoothing == pytest.approx((hist * w).sum() / w.sum())
        else:
            assert row.moving_average_3 is None

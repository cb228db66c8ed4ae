"""Monthly demand and the three-month moving-average forecast backtest.

Every product of the catalogue is handled in one job: lines are reduced to one
row per product and month (a partial + final aggregate), each product's series
is made gap-free from its first sale month to the series end, and the forecast
for a month is the mean of the three months before it (one step ahead, so a
month never sees its own actual).  Windows are partitioned by product and hold
one row per month, so their size does not grow with the sales volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quilha.functions.calendar import month_label, month_start, parse_month
from quilha.functions.money import round_units
from quilha.operators.sales import sales_lines
from quilha.operators.series import fill_monthly_gaps, moving_average_forecast
from quilha.sources.tables import Tables

# Months backtested by default and the last month of every series.
TEST_MONTHS = ("2026-01", "2026-02", "2026-03")
SERIES_END = "2026-03"
WINDOW = 3
# Product name the original forecast and recommendation scripts were run for.
DEFAULT_PRODUCT_NAME = "Fita de Vedação Marítima 19mm"


def monthly_demand(lines: DataFrame, key: str = "product_id") -> DataFrame:
    """Units and line count per ``key`` and calendar month of the order's creation."""
    return lines.groupBy(key, month_start("created_at").alias("month")).agg(
        F.sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def monthly_demand_filled(
    lines: DataFrame, end: str = SERIES_END, key: str = "product_id"
) -> DataFrame:
    """Gap-free monthly units per ``key`` from its first sale month to ``end``."""
    monthly = monthly_demand(lines, key)
    return fill_monthly_gaps(monthly, key, "month", "units", parse_month(end))


def rolling_forecast_series(
    lines: DataFrame, end: str = SERIES_END, window: int = WINDOW, key: str = "product_id"
) -> DataFrame:
    """Every series month with its trailing mean and one-month-ahead forecast."""
    series = monthly_demand_filled(lines, end, key).withColumnRenamed("units", "actual")
    return moving_average_forecast(series, key, "month", "actual", window).select(
        key, "month", "actual", "rolling_mean", "forecast"
    )


def demand_forecast_backtest(
    lines: DataFrame,
    test_months: tuple[str, ...] = TEST_MONTHS,
    end: str = SERIES_END,
    window: int = WINDOW,
    key: str = "product_id",
) -> DataFrame:
    """Actual and forecast per ``key`` for each test month inside its series.

    The filter on test months is applied after the window, so the forecasts
    still see the months before the test period.
    """
    series = rolling_forecast_series(lines, end, window, key)
    months = [parse_month(m) for m in test_months]
    return series.where(F.col("month").isin(*months)).select(key, "month", "actual", "forecast")


def summarise_backtest(backtest: DataFrame, key: str = "product_id") -> DataFrame:
    """Per ``key``: test months, mean absolute error and rounded forecast total.

    Months without a forecast are left out of both measures; the total is 0
    and the error null when no month has one.  The total rounds halves to even.
    """
    return backtest.groupBy(key).agg(
        F.count(F.lit(1)).alias("test_months"),
        F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("mae"),
        round_units(F.coalesce(F.sum("forecast"), F.lit(0.0))).alias("forecast_total"),
    )


def forecast_summary(
    lines: DataFrame,
    test_months: tuple[str, ...] = TEST_MONTHS,
    end: str = SERIES_END,
    window: int = WINDOW,
) -> DataFrame:
    return summarise_backtest(demand_forecast_backtest(lines, test_months, end, window))


def lookup_product(products: DataFrame) -> DataFrame:
    """Per product name as stored: the lowest id, all ids ascending and their count.

    The catalogue is bounded, and so is the list of ids sharing one name.
    """
    return (
        products.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.min("id").alias("first_id"),
            F.sort_array(F.collect_list("id")).alias("product_ids"),
            F.count(F.lit(1)).alias("names"),
        )
    )


def first_product_named(products: DataFrame, name: str) -> DataFrame:
    """One row ``(product_id)`` with the lowest id whose name equals ``name``; none if unknown."""
    return (
        products.where(F.col("name") == F.lit(name))
        .agg(F.min("id").alias("product_id"))
        .where(F.col("product_id").isNotNull())
    )


def named_product_forecast(
    lines: DataFrame,
    products: DataFrame,
    name: str = DEFAULT_PRODUCT_NAME,
    test_months: tuple[str, ...] = TEST_MONTHS,
    end: str = SERIES_END,
    window: int = WINDOW,
) -> DataFrame:
    """Backtest for the first product with ``name``, with its error and total on every row."""
    target = first_product_named(products, name)
    own = lines.join(F.broadcast(target), "product_id", "left_semi")
    backtest = demand_forecast_backtest(own, test_months, end, window)
    summary = summarise_backtest(backtest)
    return backtest.join(summary, "product_id").select(
        "month", "actual", "forecast", "mae", "forecast_total"
    )


def pooled_name_forecast(
    lines: DataFrame,
    test_months: tuple[str, ...] = TEST_MONTHS,
    end: str = SERIES_END,
    window: int = WINDOW,
) -> DataFrame:
    """Backtest where all products sharing a name form one series; months as ``YYYY-MM``."""
    named = lines.where(F.col("product_name").isNotNull())
    backtest = demand_forecast_backtest(named, test_months, end, window, key="product_name")
    return backtest.select(
        "product_name", month_label("month").alias("month"), "actual", "forecast"
    )


def _lines(t: Tables) -> DataFrame:
    return sales_lines(t.store_orders, t.order_items, t.product_variants, t.products)


def run_monthly_demand(spark: SparkSession, root: str) -> DataFrame:
    return monthly_demand(_lines(Tables(spark, root)))


def run_monthly_demand_filled(spark: SparkSession, root: str) -> DataFrame:
    return monthly_demand_filled(_lines(Tables(spark, root)))


def run_rolling_forecast_series(spark: SparkSession, root: str) -> DataFrame:
    return rolling_forecast_series(_lines(Tables(spark, root)))


def run_demand_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return demand_forecast_backtest(_lines(Tables(spark, root)))


def run_forecast_summary(spark: SparkSession, root: str) -> DataFrame:
    return forecast_summary(_lines(Tables(spark, root)))


def run_lookup_product(spark: SparkSession, root: str) -> DataFrame:
    return lookup_product(Tables(spark, root).products)


def run_named_product_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return named_product_forecast(_lines(t), t.products)


def run_pooled_name_forecast(spark: SparkSession, root: str) -> DataFrame:
    return pooled_name_forecast(_lines(Tables(spark, root)))


# --- a per-product model choice that competes with the baseline -----------------

VALIDATION_MONTHS = 12
SWITCH_MARGIN = 0.5
EWM_ALPHA = 0.5


def _candidate_forecasts(key: str, month: str, value: str) -> dict[str, object]:
    """One-step-ahead forecasters, each using only the months before the target."""
    ordered = Window.partitionBy(key).orderBy(month)

    def mean_of_last(n: int):
        frame = ordered.rowsBetween(-n, -1)
        return F.when(F.count(value).over(frame) == n, F.avg(value).over(frame))

    history = F.collect_list(F.col(value).cast("double")).over(ordered.rowsBetween(-12, -1))
    weights = F.transform(
        history, lambda x, i: F.pow(F.lit(1 - EWM_ALPHA), F.size(history) - 1 - i)
    )
    weighted = F.aggregate(
        F.zip_with(history, weights, lambda x, w: x * w), F.lit(0.0), lambda acc, y: acc + y
    )
    total = F.aggregate(weights, F.lit(0.0), lambda acc, w: acc + w)
    return {
        "moving_average_3": mean_of_last(3),
        "last_month": mean_of_last(1),
        "moving_average_2": mean_of_last(2),
        "moving_average_6": mean_of_last(6),
        "moving_average_12": mean_of_last(12),
        "same_month_last_year": F.lag(F.col(value).cast("double"), 12).over(ordered),
        "exponential_smoothing": F.when(F.size(history) >= 3, weighted / total),
    }


def learned_demand_forecast(
    lines: DataFrame,
    test_months: tuple[str, ...] = TEST_MONTHS,
    end: str = SERIES_END,
    validation_months: int = VALIDATION_MONTHS,
    margin: float = SWITCH_MARGIN,
) -> DataFrame:
    """Per product, a forecaster learned from the months before the test period,
    scored on the test months beside the three-month moving average.

    Candidates are moving averages of 1, 2, 3, 6 and 12 months, the same month
    a year earlier and exponential smoothing over the last year, all one step
    ahead.  Learning is hierarchical: the candidate with the lowest error over
    the validation months pooled across the catalogue is every product's
    default, and a product keeps its own best candidate only when that beats
    the default by more than ``margin`` on its own validation months (single
    products have few, noisy months).  Columns: product_id, model,
    validation_mae, test_months, mae, baseline_mae.
    """
    series = monthly_demand_filled(lines, end).withColumnRenamed("units", "actual")
    candidates = _candidate_forecasts("product_id", "month", "actual")
    names = list(candidates)
    wide = series.select(
        "product_id", "month", "actual", *[candidates[n].alias(f"_f{i}") for i, n in enumerate(names)]
    )
    long = wide.select(
        "product_id",
        "month",
        "actual",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("model"), F.lit(i).alias("priority"), F.col(f"_f{i}").alias("forecast"))
                    for i, n in enumerate(names)
                ]
            )
        ).alias("c"),
    ).select("product_id", "month", "actual", "c.*")
    first_test = parse_month(min(test_months))
    validation = long.where(
        (F.col("month") < first_test)
        & (F.col("month") >= F.add_months(first_test, -validation_months))
        & F.col("forecast").isNotNull()
    ).withColumn("_err", F.abs(F.col("actual") - F.col("forecast")))
    # Pooled choice: one row per candidate, so the default is a tiny table.
    pooled = validation.groupBy("model", "priority").agg(F.avg("_err").alias("_pooled"))
    default = pooled.agg(
        F.min_by(F.col("model"), F.struct("_pooled", "priority")).alias("default_model")
    )
    scored = validation.groupBy("product_id", "model", "priority").agg(F.avg("_err").alias("validation_mae"))
    own = scored.groupBy("product_id").agg(
        F.min_by(F.struct("model", "validation_mae"), F.struct("validation_mae", "priority")).alias("b")
    ).select("product_id", F.col("b.model").alias("own_model"), F.col("b.validation_mae").alias("own_mae"))
    with_default = scored.join(
        default.select(F.col("default_model").alias("model"), F.lit(True).alias("_is_default")), "model"
    ).select("product_id", F.col("model").alias("default_model"), F.col("validation_mae").alias("default_mae"))
    choice = own.join(with_default, "product_id", "left").select(
        "product_id",
        F.when(
            F.col("default_mae").isNull() | (F.col("own_mae") < (1 - margin) * F.col("default_mae")),
            F.struct(F.col("own_model").alias("model"), F.col("own_mae").alias("validation_mae")),
        )
        .otherwise(F.struct(F.col("default_model").alias("model"), F.col("default_mae").alias("validation_mae")))
        .alias("c"),
    ).select("product_id", "c.model", "c.validation_mae")
    tested = long.where(F.col("month").isin(*[parse_month(m) for m in test_months]))
    baseline = tested.where(F.col("model") == names[0]).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("test_months"),
        F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("baseline_mae"),
    )
    chosen = baseline.join(choice, "product_id", "left").withColumn(
        "model", F.coalesce("model", F.lit(names[0]))
    )
    # Months the chosen model cannot forecast yet (too short a history) fall back
    # to the baseline, so both are scored on the same months.
    base_rows = tested.where(F.col("model") == names[0]).select(
        "product_id", "month", "actual", F.col("forecast").alias("_base")
    )
    own_rows = tested.join(chosen.select("product_id", "model"), ["product_id", "model"]).select(
        "product_id", "month", F.col("forecast").alias("_own")
    )
    learned = (
        base_rows.join(own_rows, ["product_id", "month"], "left")
        .withColumn("_f", F.coalesce("_own", "_base"))
        .groupBy("product_id")
        .agg(F.avg(F.abs(F.col("actual") - F.col("_f"))).alias("mae"))
    )
    return chosen.join(learned, "product_id", "left").select(
        "product_id", "model", "validation_mae", "test_months", "mae", "baseline_mae"
    )


def run_learned_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return learned_demand_forecast(_lines(Tables(spark, root)))

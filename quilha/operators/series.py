"""Gap-free daily and monthly series and the moving-average forecast.

Calendars are generated from the bounds of the aggregated data (one row per
day or per key and month), never from the fact rows, so the series stay small
however many orders there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quilha.functions.calendar import day_range, month_range


def fill_daily_gaps(daily: DataFrame, day: str, measures: dict[str, Column]) -> DataFrame:
    """Every date from the first to the last ``day`` of ``daily``, both included.

    ``daily`` holds at most one row per day.  ``measures`` maps an output name to
    the fill value used for days without a row (the column of the same name is
    taken when present).
    """
    bounds = daily.agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    calendar = bounds.where(F.col("_first").isNotNull()).select(
        F.explode(day_range(F.col("_first"), F.col("_last"))).alias(day)
    )
    filled = calendar.join(daily, day, "left")
    return filled.select(
        day, *[F.coalesce(F.col(name), fill).alias(name) for name, fill in measures.items()]
    )


def fill_monthly_gaps(
    monthly: DataFrame,
    key: str,
    month: str,
    value: str,
    end: Column,
) -> DataFrame:
    """Per ``key``, every month from its first month to ``end``; missing months get 0.

    Months after ``end`` are dropped and keys first seen after ``end`` give no
    rows (``sequence`` would otherwise count backwards or fail).
    """
    kept = monthly.where(F.col(month) <= end)
    firsts = kept.groupBy(key).agg(F.min(month).alias("_first"))
    grid = firsts.select(key, F.explode(month_range(F.col("_first"), end)).alias(month))
    filled = grid.join(kept.select(key, month, value), [key, month], "left")
    return filled.select(key, month, F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value))


def trailing_mean(key: str, order: str, value: str, window: int, offset: int = 0) -> Column:
    """Mean of ``value`` over the ``window`` rows ending ``offset`` rows before the current one.

    Null unless the frame is full, so a series' first months never average a
    partial window.  The series must be gap-free for rows to mean months.
    """
    frame = (
        Window.partitionBy(key)
        .orderBy(order)
        .rowsBetween(-(window - 1) - offset, -offset)
    )
    return F.when(F.count(value).over(frame) == window, F.avg(value).over(frame))


def moving_average_forecast(
    series: DataFrame, key: str, month: str, value: str, window: int = 3
) -> DataFrame:
    """Adds ``rolling_mean`` (this month and the ``window - 1`` before) and
    ``forecast`` (the ``window`` months before this one, i.e. one step ahead).

    The window is partitioned by the series key; each partition holds one
    series of monthly rows, bounded by the number of months, not by sales volume.
    """
    return series.withColumn(
        "rolling_mean", trailing_mean(key, month, value, window, 0)
    ).withColumn("forecast", trailing_mean(key, month, value, window, 1))

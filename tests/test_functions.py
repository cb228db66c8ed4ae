"""Column expressions and table declarations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quilha.functions.calendar import month_label, month_start, weekday_name, weekday_number
from quilha.functions.format import format_metric
from quilha.functions.money import mean_in_cents, round_units
from quilha.functions.text import digits_only, standard_channel
from quilha.sources.schemas import TABLE_DDL, column_names, create_tables, schema_of


def test_calendar_expressions(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 4),), (dt.date(2026, 1, 10),)], "d date")
    got = df.select(
        weekday_number("d").alias("n"), weekday_name(weekday_number("d")).alias("name"),
        month_start("d").alias("m"), month_label(month_start("d")).alias("label"),
    ).collect()
    assert [(r.n, r.name) for r in got] == [(0, "Domingo"), (6, "Sábado")]
    assert got[0].m == dt.date(2026, 1, 1) and got[0].label == "2026-01"


def test_money_rounding(spark):
    df = spark.createDataFrame(
        [(Decimal("0.10"), 4, 2.5), (Decimal("100.00"), 20001, 3.5), (Decimal("-0.10"), 4, -2.5)],
        "total decimal(28,2), n long, x double",
    )
    got = df.select(mean_in_cents(F.col("total"), F.col("n")).alias("m"), round_units(F.col("x")).alias("r")).collect()
    assert [r.m for r in got] == [Decimal("0.03"), Decimal("0.00"), Decimal("-0.03")]
    assert [r.r for r in got] == [2, 4, -2]


def test_text_clean_up(spark):
    df = spark.createDataFrame([(" POS",), ("e-commerce",), ("Ecommerce \t",), ("pos",)], "c string")
    assert [r.s for r in df.select(standard_channel("c").alias("s")).collect()] == ["pos", "ecommerce", "ecommerce", "pos"]
    # Invented tax id for the test.
    tax = spark.createDataFrame([("123.456.789-01",)], "t string")
    assert tax.select(digits_only("t").alias("d")).first().d == "12345678901"


def test_format_metric(spark):
    df = spark.createDataFrame([(16.444444,), (0.256523,), (None,)], "v double")
    got = [r.t for r in df.select(format_metric("v", 2).alias("t")).collect()]
    assert got == ["16.44", "0.26", None]


def test_declared_tables(spark, workdir):
    assert len(TABLE_DDL) == 25 and column_names("order_items")[-1] == "line_total"
    assert schema_of("stock_movements")["quantity"].dataType.simpleString() == "decimal(18,4)"
    created = create_tables(spark, workdir, ["brands", "attributes"])
    assert created == ["brands", "attributes"]
    assert spark.table("brands").columns == column_names("brands")
    assert create_tables(spark, workdir, ["brands"]) == []
    spark.sql("DROP TABLE brands")
    spark.sql("DROP TABLE attributes")

"""How likely each customer is to buy in the coming quarter.

The model learns from the past quarters: what was known of every customer when a
quarter began, and whether they bought in it.  Customers are described by a few
binned habits, so the whole history becomes a bounded table of counts: how many
customers had these habits, and how many of them bought.  A logistic regression
is fitted to those counts.  They are whole numbers, so a rerun gives the same model.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quilha.sources.tables import Tables

START = "2026-01-01"
LEARNED_QUARTERS = 12
RIDGE = 1.0
PROBABILITY_PLACES = 9

# Habits and the number of bins each has; see _habits.
BINS = {"idle": 13, "last_quarter": 5, "last_year": 7, "active": 9, "same_season": 2, "ever": 8, "season": 4}


def purchase_propensity(orders: DataFrame, start: str = START) -> DataFrame:
    """``customer_id, probability, bought`` of every customer known before ``start``, the first day of a quarter.

    Only rows created and updated before ``start`` shape the probability.
    ``bought`` says whether the customer has an order created in that quarter.
    Several versions of an order count once.  Without past quarters to learn
    from, everyone gets one half.
    """
    now = _quarter(F.lit(start).cast("date"))
    history = _customer_quarters(orders.where((F.col("created_at") < start) & (F.col("updated_at") < start)))
    quarters = F.sequence(now - LEARNED_QUARTERS, now - 1)
    past = history.select("quarters", F.explode(quarters).alias("quarter"))
    known = past.where(F.exists("quarters", lambda q: q["quarter"] < F.col("quarter")))
    habits = known.select(*_habits(), F.exists("quarters", lambda q: q["quarter"] == F.col("quarter")).alias("bought"))
    counts = habits.groupBy(*BINS).agg(F.count("*").alias("customers"), F.count_if("bought").alias("buyers"))
    weights = fit_counts(counts.orderBy(*BINS).toPandas())

    score = F.lit(float(weights[0]))
    at = 1
    for (name, size), habit in zip(BINS.items(), _habits()):
        score = score + F.get(F.array(*[F.lit(float(w)) for w in weights[at : at + size]]), habit)
        at += size
    scored = history.withColumn("quarter", now).select("customer_id", F.round(1 / (1 + F.exp(-score)), PROBABILITY_PLACES).alias("probability"))
    end = F.add_months(F.lit(start).cast("date"), 3)
    buyers = orders.where((F.col("created_at") >= start) & (F.col("created_at") < end)).select("customer_id").distinct()
    return scored.join(buyers.withColumn("bought", F.lit(True)), "customer_id", "left").select(
        "customer_id", "probability", F.coalesce("bought", F.lit(False)).alias("bought")
    )


def fit_counts(counts) -> np.ndarray:
    """Weights of a logistic regression: a base value, then one for every bin of every habit."""
    rows = [np.ones((len(counts), 1))] + [np.eye(size)[counts[name].to_numpy(int)] for name, size in BINS.items()]
    inputs = np.concatenate(rows, axis=1)
    customers, buyers = counts["customers"].to_numpy(float), counts["buyers"].to_numpy(float)
    weights = np.zeros(inputs.shape[1])
    pull = np.full(len(weights), RIDGE)
    pull[0] = 1e-6
    for _ in range(30):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (buyers - customers * chance) - pull * weights
        curve = (inputs * (customers * chance * (1 - chance))[:, None]).T @ inputs + np.diag(pull)
        step = np.linalg.solve(curve, slope)
        weights = weights + np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-10:
            break
    return weights


def _quarter(day: Column) -> Column:
    """Number of a calendar quarter; the next one has the next number."""
    return F.year(day) * 4 + F.quarter(day) - 1


def _customer_quarters(orders: DataFrame) -> DataFrame:
    """Per customer, the quarters they ordered in: number, orders and last day.

    A customer's list is bounded by the calendar.
    """
    known = orders.where("customer_id is not null").select("customer_id", "id", F.to_date("created_at").alias("day")).distinct()
    quarterly = known.groupBy("customer_id", _quarter(F.col("day")).alias("quarter")).agg(
        F.count("*").alias("orders"), F.max("day").alias("last_day")
    )
    return quarterly.groupBy("customer_id").agg(
        F.collect_list(F.struct("quarter", "orders", "last_day")).alias("quarters")
    )


def _habits() -> list[Column]:
    """Habits before the column ``quarter``, from the column ``quarters``, in the order of :data:`BINS`."""
    now = F.col("quarter")
    before = F.filter("quarters", lambda q: q["quarter"] < now)

    def orders(first: int | None, last: int = 1) -> Column:
        """Orders from ``first`` to ``last`` quarters ago."""
        chosen = before if first is None else F.filter(before, lambda q: (q["quarter"] >= now - first) & (q["quarter"] <= now - last))
        return F.aggregate(chosen, F.lit(0).cast("long"), lambda n, q: n + q["orders"])

    start = F.make_date((now / 4).cast("int"), now % 4 * 3 + 1, F.lit(1))
    idle = F.datediff(start, F.array_max(F.transform(before, lambda q: q["last_day"])))
    active = F.size(F.filter(before, lambda q: q["quarter"] >= now - BINS["active"] + 1))
    values = [
        _magnitude(idle), _magnitude(orders(1)), _magnitude(orders(4)), active,
        (orders(4, 4) > 0).cast("int"), _magnitude(orders(None)), now % 4,
    ]
    return [F.least(v, F.lit(size - 1)).cast("int").alias(name) for v, (name, size) in zip(values, BINS.items())]


def _magnitude(number: Column) -> Column:
    """0 for 0, 1 for 1, 2 for 2 and 3, 3 for 4 to 7 and so on."""
    return F.when(number > 0, F.floor(F.log2(number.cast("double"))) + 1).otherwise(0)


def run_purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    return purchase_propensity(Tables(spark, root).store_orders)

"""Gold tables: the sales-line table and the datasets behind the sales dashboard.

The dashboard needs three small datasets: weekday averages, one product's
forecast and one product's neighbours.  The last two read the same sales-line
join, so it is written once as a gold table and both are computed from it;
the three results are written as small gold tables the dashboard reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quilha.operators.sales import SALES_LINE_COLUMNS, buyer_pairs, sales_lines
from quilha.plans.forecast import DEFAULT_PRODUCT_NAME, pooled_name_forecast
from quilha.plans.recommend import similar_to_named_product
from quilha.plans.weekday import weekday_sales
from quilha.session import scratch_path
from quilha.sources.tables import Tables


def write_sales_lines(lines: DataFrame, target: str) -> DataFrame:
    """Write the sales-line gold table (replacing it) and return it as stored."""
    lines.write.mode("overwrite").parquet(target)
    return lines.sparkSession.read.parquet(target).select(*SALES_LINE_COLUMNS)


def dashboard_datasets(
    orders: DataFrame, lines: DataFrame, products: DataFrame, name: str = DEFAULT_PRODUCT_NAME
) -> dict[str, DataFrame]:
    """The three dashboard datasets from orders and one (stored) sales-line table.

    ``weekday``: weekday averages and zero days; ``forecast``: the pooled
    moving-average backtest of every product called ``name`` with text months;
    ``neighbours``: the five products most bought together with the first
    product called ``name``, as name and score.
    """
    weekday = weekday_sales(orders).select("weekday", "weekday_name", "avg_sales", "zero_days")
    forecast = pooled_name_forecast(lines.where(F.col("product_name") == F.lit(name)))
    neighbours = similar_to_named_product(buyer_pairs(lines), products, name).select(
        "rank", "name", "score"
    )
    return {"weekday": weekday, "forecast": forecast, "neighbours": neighbours}


def refresh_dashboard(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Rebuild the gold sales lines and the three dashboard tables under ``target``.

    Returns one row per dataset with its row count.
    """
    t = Tables(spark, root)
    lines = write_sales_lines(
        sales_lines(t.store_orders, t.order_items, t.product_variants, t.products),
        f"{target}/sales_lines",
    )
    counts = []
    for name, df in dashboard_datasets(t.store_orders, lines, t.products).items():
        path = f"{target}/dashboard_{name}"
        df.write.mode("overwrite").parquet(path)
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("dataset"), "rows"
            )
        )
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def run_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    lines = sales_lines(t.store_orders, t.order_items, t.product_variants, t.products)
    return write_sales_lines(lines, scratch_path(spark, "sales_lines"))


def run_dashboard_datasets(spark: SparkSession, root: str) -> DataFrame:
    return refresh_dashboard(spark, root, scratch_path(spark, "dashboard"))

"""Command-line entry points for the jobs that run on their own.

Examples::

    spark-submit -m quilha weekday --tables /data/tables
    python -m quilha forecast --tables /data/tables --test-months 2026-01 2026-02 2026-03 --end 2026-03 --out /gold/forecast
    python -m quilha recommend --tables /data/tables --k 5 --out /gold/neighbours
    python -m quilha product-forecast --tables /data/tables --name "Fita de Vedação Marítima 19mm"
    python -m quilha neighbours --tables /data/tables --name "Fita de Vedação Marítima 19mm"
    python -m quilha elite --tables /data/tables --by categories
    python -m quilha dashboard --tables /data/tables --target /gold/dashboard
    python -m quilha refresh --tables /data/tables --target /warehouse
    python -m quilha csv-sql --csv /exports/orders.csv --query "SELECT count(*) FROM {view}"
    python -m quilha infer-ddl --landing /landing/bronze --out /ddl
    python -m quilha load-bronze --landing /landing/bronze --target /lake/bronze
    python -m quilha stream-bronze --landing /landing/bronze --target /lake/bronze --checkpoint /ckpt/bronze --every "5 minutes"
    python -m quilha stream-stock --landing /landing/bronze --target /lake/stock --checkpoint /ckpt/stock
"""

from __future__ import annotations

import argparse
import sys

from quilha.session import build_session
from quilha.sources.landing import read_landing_folder
from quilha.sources.tables import Tables


def _emit(df, out: str | None, replace: bool = False, show: int = 50) -> None:
    """Write the result to ``out`` (an existing folder only with ``replace``) or print it."""
    if out:
        df.write.mode("overwrite" if replace else "errorifexists").parquet(out)
    else:
        df.show(show, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quilha", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--replace", action="store_true", help="replace an existing --out folder")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("weekday", help="average store sales per weekday over a full calendar")
    p.add_argument("--tables", required=True)
    p.add_argument("--out")

    p = sub.add_parser("forecast", help="moving-average backtest for every product")
    p.add_argument("--tables", required=True)
    p.add_argument("--test-months", nargs="+", default=["2026-01", "2026-02", "2026-03"])
    p.add_argument("--end", default="2026-03")
    p.add_argument("--window", type=int, default=3)
    p.add_argument("--out")

    p = sub.add_parser("product-forecast", help="backtest for one product chosen by name")
    p.add_argument("--tables", required=True)
    p.add_argument("--name", default="Fita de Vedação Marítima 19mm")
    p.add_argument("--out")

    p = sub.add_parser("recommend", help="k most similar products for every purchased product")
    p.add_argument("--tables", required=True)
    p.add_argument("--k", type=int, default=5)
    p.add_argument("--out")

    p = sub.add_parser("neighbours", help="products most bought together with one product chosen by name")
    p.add_argument("--tables", required=True)
    p.add_argument("--name", default="Fita de Vedação Marítima 19mm")
    p.add_argument("--out")

    p = sub.add_parser("elite", help="best customers by average ticket, or the categories they buy")
    p.add_argument("--tables", required=True)
    p.add_argument("--by", choices=("customers", "categories"), default="customers")
    p.add_argument("--out")

    p = sub.add_parser("dashboard", help="rebuild the tables that the sales dashboard reads")
    p.add_argument("--tables", required=True)
    p.add_argument("--target", required=True)

    p = sub.add_parser("refresh", help="rebuild and check all bronze, silver and gold tables")
    p.add_argument("--tables", required=True)
    p.add_argument("--target", required=True)

    p = sub.add_parser("csv-sql", help="run SQL on a headed CSV file without loading it")
    p.add_argument("--csv", required=True)
    p.add_argument("--query", required=True, help="SQL with {view} in place of the table name")
    p.add_argument("--out")

    p = sub.add_parser("infer-ddl", help="CREATE TABLE statements for a landing folder")
    p.add_argument("--landing", required=True)
    p.add_argument("--out", required=True, help="folder for one DDL script per batch folder")

    p = sub.add_parser("load-bronze", help="append every landed CSV file to its bronze table")
    p.add_argument("--landing", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--overwrite", action="store_true", help="replace the tables instead of appending")

    for name, text in (
        ("stream-bronze", "load every newly landed CSV file into the bronze tables exactly once"),
        ("stream-stock", "keep stock on hand current from landed stock movement files"),
    ):
        p = sub.add_parser(name, help=text)
        p.add_argument("--landing", required=True)
        p.add_argument("--target", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--every", help="keep running on this interval, e.g. '5 minutes'")

    args = parser.parse_args(argv)
    spark = build_session(master=args.master)

    if args.command == "weekday":
        from quilha.plans.weekday import weekday_sales

        _emit(weekday_sales(Tables(spark, args.tables).store_orders), args.out, args.replace)
    elif args.command == "forecast":
        from quilha.operators.sales import sales_lines
        from quilha.plans.forecast import demand_forecast_backtest

        t = Tables(spark, args.tables)
        lines = sales_lines(t.store_orders, t.order_items, t.product_variants, t.products)
        _emit(demand_forecast_backtest(lines, tuple(args.test_months), args.end, args.window), args.out, args.replace)
    elif args.command == "product-forecast":
        from quilha.operators.sales import sales_lines
        from quilha.plans.forecast import named_product_forecast

        t = Tables(spark, args.tables)
        lines = sales_lines(t.store_orders, t.order_items, t.product_variants, t.products)
        _emit(named_product_forecast(lines, t.products, args.name), args.out, args.replace)
    elif args.command == "recommend":
        from quilha.operators.sales import buyer_pairs, sales_lines
        from quilha.plans.recommend import recommend_products

        t = Tables(spark, args.tables)
        pairs = buyer_pairs(sales_lines(t.store_orders, t.order_items, t.product_variants, t.products))
        _emit(recommend_products(pairs, t.products, args.k), args.out, args.replace)
    elif args.command == "neighbours":
        from quilha.operators.sales import buyer_pairs, sales_lines
        from quilha.plans.recommend import similar_to_named_product

        t = Tables(spark, args.tables)
        pairs = buyer_pairs(sales_lines(t.store_orders, t.order_items, t.product_variants, t.products))
        _emit(similar_to_named_product(pairs, t.products, args.name), args.out, args.replace)
    elif args.command == "elite":
        from quilha.plans.customers import run_elite_categories, run_elite_customers

        job = run_elite_customers if args.by == "customers" else run_elite_categories
        _emit(job(spark, args.tables), args.out, args.replace)
    elif args.command == "dashboard":
        from quilha.plans.marts import refresh_dashboard

        refresh_dashboard(spark, args.tables, args.target).show()
    elif args.command == "refresh":
        from quilha.plans.warehouse import refresh_warehouse

        refresh_warehouse(Tables(spark, args.tables), args.target).show(1000, truncate=False)
    elif args.command == "csv-sql":
        from quilha.plans.ingest import csv_sql

        _emit(csv_sql(spark, args.csv, args.query), args.out, args.replace)
    elif args.command == "infer-ddl":
        from quilha.plans.ingest import infer_folder_ddl, write_ddl_scripts

        write_ddl_scripts(infer_folder_ddl(read_landing_folder(spark, args.landing)), args.out)
    elif args.command == "load-bronze":
        from quilha.plans.ingest import load_bronze

        mode = "overwrite" if args.overwrite else "append"
        load_bronze(spark, read_landing_folder(spark, args.landing), args.target, mode).show(100, False)
    elif args.command in ("stream-bronze", "stream-stock"):
        from quilha.streaming import landing

        files = landing.read_landed_files(spark, args.landing, files_per_batch=100)
        job = landing.bronze_ingest_stream if args.command == "stream-bronze" else landing.stock_on_hand_stream
        query = job(files, args.target, args.checkpoint, args.every)
        if query is not None:
            query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

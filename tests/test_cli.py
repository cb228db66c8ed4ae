"""Commands that write or print the result of one job."""

from __future__ import annotations

from quilha.cli import main


def test_csv_sql_reads_the_file_in_place(spark, workdir):
    with open(f"{workdir}/pipes.csv", "w", encoding="utf-8") as handle:  # made-up file
        handle.write("id,size\n1,3\n2,5\n")
    query = "SELECT count(*) AS n, sum(size) AS total FROM {view}"
    assert main(["csv-sql", "--csv", f"{workdir}/pipes.csv", "--query", query, "--out", f"{workdir}/out"]) == 0
    assert [tuple(r) for r in spark.read.parquet(f"{workdir}/out").collect()] == [(2, 8)]


def test_reports_are_written(spark, sf0001, workdir):
    for command in (["neighbours"], ["elite"], ["elite", "--by", "categories"]):
        out = f"{workdir}/{'-'.join(command).replace('--', '')}"
        assert main([*command, "--tables", sf0001, "--out", out]) == 0
        assert spark.read.parquet(out).count() > 0


def test_dashboard_tables_are_rebuilt(spark, sf0001, workdir):
    assert main(["dashboard", "--tables", sf0001, "--target", f"{workdir}/gold"]) == 0
    assert spark.read.parquet(f"{workdir}/gold/dashboard_weekday").count() == 7

"""End-to-end jobs.  Each job has a DataFrame-level function and a ``run_*``
function taking ``(spark, tables_root)`` that reads the stored tables."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, used to test the job.

    The SQL reads the tables as views named after them (``store_orders`` ...).
    """
    return resources.files(__package__).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")


def has_reference_sql(name: str) -> bool:
    return resources.files(__package__).joinpath(f"sql/{name}.sql").is_file()

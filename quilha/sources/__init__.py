"""Readers: stored Parquet tables, landed CSV files, exported CSV and JDBC reports."""

from quilha.sources.tables import TABLE_NAMES, Tables

__all__ = ["TABLE_NAMES", "Tables"]

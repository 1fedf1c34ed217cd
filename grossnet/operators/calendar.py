"""Fiscal year and quarter columns applied to the expense ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grossnet.functions import sql as S
from grossnet.functions.fiscal import with_fiscal_quarter, with_fiscal_year
from grossnet.sources.tables import Tables


def expenses_with_fiscal_year(t: Tables) -> DataFrame:
    """Every expense with the fiscal year of its date."""
    return with_fiscal_year(t["expenses"].select("expense_id", "date"), "date")


def expenses_with_fiscal_quarter(t: Tables) -> DataFrame:
    """Every expense with the fiscal quarter of its date."""
    return with_fiscal_quarter(t["expenses"].select("expense_id", "date"), "date")


def with_fiscal_year_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return expenses_with_fiscal_year(Tables(spark, base_dir))


def with_fiscal_quarter_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return expenses_with_fiscal_quarter(Tables(spark, base_dir))


# Reference SQL (DuckDB), used to check the calendar columns.
WITH_FISCAL_YEAR_SQL = f"SELECT expense_id, date, {S.fy('date')} AS fiscal_year FROM expenses"

WITH_FISCAL_QUARTER_SQL = """
SELECT expense_id, date, 'Q' || CAST(quarter(date + INTERVAL 4 MONTH) AS VARCHAR) AS fiscal_quarter FROM expenses
"""

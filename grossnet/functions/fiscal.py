"""Fiscal calendar.

The company's fiscal year runs from September to August and is named after the
year it ends in: 2020-09-01 falls in FY2021 and 2020-08-31 in FY2020.  The year
is the calendar year of the date shifted forward by four months.  Filters on a
fiscal year are emitted as a date range, which Parquet scans can push down,
rather than as a predicate on a computed year, which they cannot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# First calendar month of the fiscal year (September).
FISCAL_START_MONTH = 9


def _shift(start_month: int) -> int:
    return (13 - start_month) % 12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_year(date: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    """The fiscal year of ``date`` as an int; null for a null date."""
    return F.year(F.add_months(_col(date), _shift(start_month))).cast("int")


def fiscal_quarter(date: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    """'Q1' for the first three months of the fiscal year through 'Q4'; null for null."""
    return F.concat(F.lit("Q"), F.quarter(F.add_months(_col(date), _shift(start_month))).cast("string"))


def fiscal_year_bounds(fy: int, start_month: int = FISCAL_START_MONTH) -> tuple[dt.date, dt.date]:
    """First day of fiscal year ``fy`` and first day of the next one."""
    shift = _shift(start_month)
    if shift == 0:
        return dt.date(fy, 1, 1), dt.date(fy + 1, 1, 1)
    return dt.date(fy - 1, 12 - shift + 1, 1), dt.date(fy, 12 - shift + 1, 1)


def in_fiscal_year(date: Column | str, fy: int, start_month: int = FISCAL_START_MONTH) -> Column:
    """True when ``date`` falls in fiscal year ``fy``, as a pushable date range."""
    lo, hi = fiscal_year_bounds(fy, start_month)
    d = _col(date)
    return (d >= F.lit(lo)) & (d < F.lit(hi))


def in_fiscal_quarter(date: Column | str, fy: int, quarter: str,
                      start_month: int = FISCAL_START_MONTH) -> Column:
    """True when ``date`` falls in quarter 'Q1'..'Q4' of fiscal year ``fy``."""
    if quarter not in ("Q1", "Q2", "Q3", "Q4"):
        raise ValueError(f"quarter must be 'Q1' to 'Q4', got {quarter!r}")
    lo, _ = fiscal_year_bounds(fy, start_month)
    months = 3 * (int(quarter[1]) - 1)
    q_lo = _add_months(lo, months)
    q_hi = _add_months(lo, months + 3)
    d = _col(date)
    return (d >= F.lit(q_lo)) & (d < F.lit(q_hi))


def _add_months(day: dt.date, months: int) -> dt.date:
    m = day.month - 1 + months
    return dt.date(day.year + m // 12, m % 12 + 1, 1)


def with_fiscal_year(df: DataFrame, date_col: str = "date",
                     start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Add ``fiscal_year`` computed from ``date_col`` to every row."""
    return df.withColumn("fiscal_year", fiscal_year(date_col, start_month))


def with_fiscal_quarter(df: DataFrame, date_col: str = "date",
                        start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Add ``fiscal_quarter`` ('Q1'..'Q4') computed from ``date_col`` to every row."""
    return df.withColumn("fiscal_quarter", fiscal_quarter(date_col, start_month))


def sql_functions(spark: SparkSession, database: str | None = None) -> None:
    """Create ``get_fiscal_year`` and ``get_fiscal_quarter`` for ``spark.sql`` users, in ``database`` or, without one, for this session.

    They are SQL functions, so Catalyst inlines them; no Python runs per row.
    """
    kind, where = ("", f"{database}.") if database else ("TEMPORARY ", "")
    for name, result in (("get_fiscal_year", "INT RETURN CAST(year(add_months(calendar_date, 4)) AS INT)"),
                         ("get_fiscal_quarter", "STRING RETURN concat('Q', CAST(quarter(add_months(calendar_date, 4)) AS STRING))")):
        spark.sql(f"CREATE OR REPLACE {kind}FUNCTION {where}{name}(calendar_date DATE) RETURNS {result}")

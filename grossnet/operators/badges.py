"""Gold and Silver market badges from the quantity sold in a fiscal year.

A market earns 'Gold' when its total quantity in the fiscal year (computed
from the sale date) is strictly above a threshold, else 'Silver'.  Totals are
64-bit sums.  ``market_badge`` answers for one market and always returns one
row; ``market_badges`` labels every market and year in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions import sql as S
from grossnet.functions.fiscal import fiscal_year, in_fiscal_year
from grossnet.sources.tables import Tables

DEFAULT_MARKET = "Lunaris"
DEFAULT_FY = 2021
DEFAULT_THRESHOLD = 5_000_000


def badge(total, threshold: int):
    return F.when(total > F.lit(threshold), F.lit("Gold")).otherwise(F.lit("Silver"))


def market_badge(t: Tables, market: str = DEFAULT_MARKET, fy: int = DEFAULT_FY,
                 threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """One row: the badge of ``market`` in fiscal year ``fy``; an unknown market is 'Silver'."""
    sales = t["fact_sales_monthly"].where(in_fiscal_year("date", fy)).select("customer_code", "sold_quantity")
    customers = t["dim_customer"].where(F.col("market") == F.lit(market)).select("customer_code")
    total = sales.join(customers, "customer_code").agg(F.sum("sold_quantity").cast("bigint").alias("_total"))
    return total.select(badge(F.col("_total"), threshold).alias("market_badge"))


def badge_table(sales: DataFrame, customers: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                year_col=None) -> DataFrame:
    """Badges per market and fiscal year of already-chosen sales rows."""
    year = fiscal_year("date") if year_col is None else F.col(year_col)
    rows = sales.join(customers.select("customer_code", "market"), "customer_code")
    totals = rows.groupBy("market", year.alias("fiscal_year")).agg(
        F.sum("sold_quantity").cast("bigint").alias("total_sold_quantity"))
    return totals.select("market", "fiscal_year", "total_sold_quantity",
                         badge(F.col("total_sold_quantity"), threshold).alias("market_badge"))


def market_badges(t: Tables, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The badge of every market and fiscal year with sales."""
    sales = t["fact_sales_monthly"].select("date", "customer_code", "sold_quantity")
    return badge_table(sales, t["dim_customer"], threshold)


def market_badge_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return market_badge(Tables(spark, base_dir))


def market_badges_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return market_badges(Tables(spark, base_dir))


# Reference SQL (DuckDB) for the default parameters, used to check the operators.
MARKET_BADGE_SQL = f"""
SELECT CASE WHEN sum(s.sold_quantity) > 5000000 THEN 'Gold' ELSE 'Silver' END AS market_badge
FROM fact_sales_monthly s JOIN dim_customer c ON c.customer_code = s.customer_code
WHERE c.market = 'Lunaris' AND {S.fy('s.date')} = 2021
"""

MARKET_BADGES_SQL = f"""
SELECT c.market, {S.fy('s.date')} AS fiscal_year, CAST(sum(s.sold_quantity) AS BIGINT) AS total_sold_quantity,
       CASE WHEN sum(s.sold_quantity) > 5000000 THEN 'Gold' ELSE 'Silver' END AS market_badge
FROM fact_sales_monthly s JOIN dim_customer c ON c.customer_code = s.customer_code
GROUP BY 1, 2
"""

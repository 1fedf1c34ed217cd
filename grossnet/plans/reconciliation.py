"""Clean sales set against clean forecasts, with what only one side has.

``build_fact_act_est_table`` holds matched keys only, so it hides sales that nobody forecast and
forecasts that never sold.  This table keeps both, for planners who look for the gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.fiscal import fiscal_year
from grossnet.plans import build, cleaning, storage
from grossnet.plans.cleaning import SALES_KEYS
from grossnet.session import work_dir
from grossnet.sources.tables import Tables

RECONCILIATION_SCHEMA = (
    "date date, fiscal_year int, product_code string, customer_code bigint, sold_quantity bigint, forecast_quantity bigint, "
    "status string, abs_err bigint"
)


def forecast_reconciliation(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """One row per key of clean ``sales`` or ``forecasts``, with its status and absolute error.

    status is matched, unforecast (only sold), unsold (only forecast, up to the latest month with
    sales) or open (only forecast, later than that; its error is null).
    """
    latest = sales.select(F.max("date")).scalar()
    rows = sales.select(*SALES_KEYS, "sold_quantity", F.lit(True).alias("_sold")).join(
        forecasts.select(*SALES_KEYS, "forecast_quantity", F.lit(True).alias("_forecast")), SALES_KEYS, "full")
    status = (F.when(F.col("_sold") & F.col("_forecast"), "matched").when(F.col("_sold"), "unforecast")
              .when(F.col("date") <= latest, "unsold").otherwise("open"))
    error = F.abs(F.coalesce("forecast_quantity", F.lit(0)) - F.coalesce("sold_quantity", F.lit(0)))
    return rows.withColumn("status", status).select(
        "date", fiscal_year("date").alias("fiscal_year"), "product_code", "customer_code", "sold_quantity", "forecast_quantity",
        "status", F.when(F.col("status") != "open", error).alias("abs_err"))


def build_forecast_reconciliation_table(t: Tables, path: str) -> DataFrame:
    """Write the reconciliation of all sales and forecasts by fiscal year."""
    sales = cleaning.once(cleaning.clean_sales(t))
    storage.write_table(forecast_reconciliation(sales, cleaning.clean_forecasts(t)), path, ["fiscal_year"])
    return storage.read_table(t.spark, path, RECONCILIATION_SCHEMA)


def build_forecast_reconciliation_table_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_forecast_reconciliation_table(Tables(spark, base_dir), work_dir(spark, "build_forecast_reconciliation_table"))


# Reference SQL (DuckDB).
BUILD_FORECAST_RECONCILIATION_TABLE_SQL = build.CLEAN_CTES + """, last_sale AS (SELECT max(date) AS last_date FROM clean_sales),
sides AS (
  SELECT date, product_code, customer_code, s.sold_quantity, f.forecast_quantity,
         CASE WHEN f.forecast_quantity IS NULL THEN 'unforecast' WHEN s.sold_quantity IS NOT NULL THEN 'matched'
              WHEN date > last_date THEN 'open' ELSE 'unsold' END AS status
  FROM clean_sales s FULL JOIN clean_forecasts f USING (date, product_code, customer_code), last_sale
)
SELECT date, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year, product_code, customer_code, sold_quantity, forecast_quantity, status,
       CASE WHEN status <> 'open' THEN abs(coalesce(forecast_quantity, 0) - coalesce(sold_quantity, 0)) END AS abs_err
FROM sides
"""

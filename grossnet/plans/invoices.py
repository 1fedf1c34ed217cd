"""Invoices against recorded sales and agreed prices, and how quantities react to the price charged.

Exact repeats of an invoice line count once in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.fiscal import fiscal_year
from grossnet.functions.money import MONEY_SUM
from grossnet.plans import build, cleaning, storage
from grossnet.plans.cleaning import first_failure, known, once
from grossnet.session import work_dir
from grossnet.sources.tables import SCHEMAS, Tables

RECONCILED_SCHEMA = (
    "month date, fiscal_year int, product_code string, customer_code bigint, sold_quantity bigint, invoiced_quantity bigint, quantity_gap bigint, "
    "invoiced_amount decimal(28,2), agreed_amount decimal(28,2), amount_gap decimal(28,2)"
)
REJECTED_LINES_SCHEMA = f"{SCHEMAS['fact_invoice_lines']}, reason string"


def judge_lines(t: Tables) -> DataFrame:
    """Distinct invoice lines with ``reason``, the first failed check or null."""
    rows = t["fact_invoice_lines"].distinct()
    rows = rows.join(known(t["dim_product"], "product_code", "_has_product"), "product_code", "left")
    rows = rows.join(known(t["dim_customer"], "customer_code", "_has_customer"), "customer_code", "left")
    reason = first_failure([
        (F.col("net_price").isNull(), "null_price"),
        (F.col("net_price") < 0, "negative_price"),
        (F.col("_has_product").isNull(), "unknown_product"),
        (F.col("_has_customer").isNull(), "unknown_customer"),
    ])
    return rows.select(*(f.split()[0] for f in SCHEMAS["fact_invoice_lines"].split(", ")), reason.alias("reason"))


def reconciled(lines: DataFrame, sales: DataFrame, prices: DataFrame, discounts: DataFrame) -> DataFrame:
    """Sold and invoiced quantities and amounts per month, product and customer; credits subtract, and a missing side is 0.

    Both sides are added up in one aggregation, not joined, so a very large customer is no hot key.
    """
    keys = ["month", "product_code", "customer_code"]
    amount = (F.col("quantity").cast("decimal(14,0)") * F.col("net_price")).cast(MONEY_SUM)
    billed = lines.select(F.trunc("invoice_date", "month").alias("month"), *keys[1:], F.lit(0).cast("bigint").alias("sold"), F.col("quantity").alias("billed"), amount.alias("amount"))
    sold = sales.select(F.trunc("date", "month"), *keys[1:], "sold_quantity", F.lit(0).cast("bigint"), F.lit(0).cast(MONEY_SUM))
    rows = billed.union(sold).groupBy(*keys).agg(
        F.sum("sold").alias("sold_quantity"), F.sum("billed").alias("invoiced_quantity"), F.sum("amount").cast(MONEY_SUM).alias("invoiced_amount"))
    rows = rows.withColumn("fiscal_year", fiscal_year("month"))
    rows = rows.join(prices, ["product_code", "fiscal_year"], "left").join(discounts, ["customer_code", "fiscal_year"], "left")
    agreed = F.col("invoiced_quantity").cast("decimal(14,0)") * F.col("gross_price") * (F.lit(1).cast("decimal(1,0)") - F.col("pre_invoice_discount_pct"))
    rows = rows.withColumn("agreed_amount", F.round(agreed, 2).cast(MONEY_SUM))
    return rows.select("month", "fiscal_year", "product_code", "customer_code", "sold_quantity", "invoiced_quantity",
                       (F.col("invoiced_quantity") - F.col("sold_quantity")).alias("quantity_gap"), "invoiced_amount", "agreed_amount",
                       (F.col("invoiced_amount") - F.col("agreed_amount")).cast(MONEY_SUM).alias("amount_gap"))


def reconcile_invoices(t: Tables, path: str, quarantine_path: str) -> DataFrame:
    """Write the reconciliation by fiscal year, and the rejected invoice lines with the reason; return the reconciliation."""
    lines = once(judge_lines(t))
    storage.write_table(lines.where("reason is not null"), quarantine_path)
    rows = reconciled(lines.where("reason is null"), cleaning.clean_sales(t), cleaning.clean_prices(t), cleaning.clean_pre_deductions(t))
    storage.write_table(rows, path, ["fiscal_year"])
    return storage.read_table(t.spark, path, RECONCILED_SCHEMA)


def price_sensitivity_by_product(t: Tables) -> DataFrame:
    """The slope of ln(quantity) on ln(price) per product, over its invoice lines with both above 0, and how well the line fits.

    A slope of -1.2 means that a 1 % higher price goes with about 1.2 % less quantity.  Slope and fit are null unless the lines hold two
    different prices and quantities.  Both come from sums that tasks can merge, so a product with very many lines is no hot key.
    """
    lines = t["fact_invoice_lines"].distinct().where("net_price > 0 and quantity > 0")
    quantity, price = F.ln(F.col("quantity").cast("double")), F.ln(F.col("net_price").cast("double"))
    fits = (F.min("net_price") < F.max("net_price")) & (F.min("quantity") < F.max("quantity"))
    return lines.groupBy("product_code").agg(
        F.count("*").alias("line_count"), F.when(fits, F.round(F.regr_slope(quantity, price), 6)).alias("price_elasticity"),
        F.when(fits, F.round(F.regr_r2(quantity, price), 6)).alias("r_squared"))


def reconcile_invoices_at(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_dir(spark, "reconcile_invoices")
    return reconcile_invoices(Tables(spark, base_dir), f"{root}/reconciled", f"{root}/quarantine")


def price_sensitivity_by_product_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_sensitivity_by_product(Tables(spark, base_dir))


# Reference SQL (DuckDB).
RECONCILE_INVOICES_SQL = build.CLEAN_CTES + """, billed AS (
  SELECT date_trunc('month', invoice_date)::DATE AS month, product_code, customer_code, sum(quantity) AS n, sum(quantity * net_price) AS amount
  FROM (SELECT DISTINCT * FROM fact_invoice_lines)
  WHERE net_price >= 0 AND product_code IN (SELECT product_code FROM dim_product) AND customer_code IN (SELECT customer_code FROM dim_customer)
  GROUP BY ALL
), sold AS (
  SELECT date_trunc('month', date)::DATE AS month, product_code, customer_code, sum(sold_quantity) AS n FROM clean_sales GROUP BY ALL
), met AS (
  SELECT month, CAST(year(month + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year, product_code, customer_code, CAST(coalesce(s.n, 0) AS BIGINT) AS sold_quantity,
         CAST(coalesce(b.n, 0) AS BIGINT) AS invoiced_quantity, CAST(coalesce(b.amount, 0) AS DECIMAL(28,2)) AS invoiced_amount
  FROM billed b FULL JOIN sold s USING (month, product_code, customer_code)
), priced AS (
  SELECT m.*, CAST(round(CAST(invoiced_quantity AS DECIMAL(14,0)) * gross_price * (1 - pre_invoice_discount_pct), 2) AS DECIMAL(28,2)) AS agreed_amount
  FROM met m LEFT JOIN clean_price USING (product_code, fiscal_year) LEFT JOIN clean_pre USING (customer_code, fiscal_year)
)
SELECT month, fiscal_year, product_code, customer_code, sold_quantity, invoiced_quantity, invoiced_quantity - sold_quantity AS quantity_gap,
       invoiced_amount, agreed_amount, CAST(invoiced_amount - agreed_amount AS DECIMAL(28,2)) AS amount_gap
FROM priced
"""

PRICE_SENSITIVITY_BY_PRODUCT_SQL = """
SELECT product_code, count(*) AS line_count,
       CASE WHEN count(DISTINCT net_price) > 1 AND count(DISTINCT quantity) > 1 THEN round(regr_slope(ln(quantity), ln(net_price)), 6) END AS price_elasticity,
       CASE WHEN count(DISTINCT net_price) > 1 AND count(DISTINCT quantity) > 1 THEN round(regr_r2(ln(quantity), ln(net_price)), 6) END AS r_squared
FROM (SELECT DISTINCT * FROM fact_invoice_lines) WHERE net_price > 0 AND quantity > 0 GROUP BY product_code
"""

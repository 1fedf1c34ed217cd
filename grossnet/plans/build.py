"""Materialise the reporting tables from the clean tables.

``clean_net_sales`` is the gross-to-net waterfall on clean inputs, with
post-invoice deductions matched on the sale's own customer, product and month,
so no sale is counted twice.  ``clean_act_est`` puts clean actuals beside clean
forecasts.  The build jobs write these, and the reports derived from them, as
Parquet tables partitioned by fiscal year and month, so later refreshes rewrite
only the months they touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grossnet.functions import money
from grossnet.functions import sql as S
from grossnet.functions.fiscal import fiscal_year
from grossnet.operators.badges import DEFAULT_THRESHOLD, badge_table
from grossnet.operators.forecast import error_measures
from grossnet.plans import cleaning, storage
from grossnet.plans.cleaning import MONTH_PARTITIONS, SALES_KEYS, one_row_per_code
from grossnet.session import work_dir
from grossnet.sources.tables import Tables

NET_SALES_TABLE_SCHEMA = (
    "date date, fiscal_year int, product_code string, product string, variant string, customer_code bigint, "
    "market string, sold_quantity bigint, gross_price_per_item decimal(12,4), gross_total_price decimal(18,2), "
    "pre_invoice_discount_pct decimal(6,4), net_invoice_sales decimal(30,6), "
    "post_invoice_deductions decimal(7,4), net_sales decimal(18,2)"
)
ACT_EST_TABLE_SCHEMA = (
    "date date, fiscal_year int, product_code string, customer_code bigint, sold_quantity bigint, "
    "forecast_quantity bigint"
)
ACCURACY_REPORT_SCHEMA = (
    "customer_code bigint, fiscal_year int, customer string, market string, total_sold_quantity bigint, "
    "total_forecast_quantity bigint, net_err bigint, net_err_pct double, abs_err bigint, abs_err_pct double, "
    "forecast_accuracy double"
)
BADGE_TABLE_SCHEMA = "market string, fiscal_year int, total_sold_quantity bigint, market_badge string"
TOP5_SCHEMA = "report string, fiscal_year int, position int, name string, net_sales_in_millions decimal(18,2)"


def products(t: Tables) -> DataFrame:
    """The product dimension with one row per code, values as stored."""
    return one_row_per_code(t["dim_product"], "product_code", "product")


def customers(t: Tables) -> DataFrame:
    """The customer dimension with one row per code, values as stored."""
    return one_row_per_code(t["dim_customer"], "customer_code", "customer")


def waterfall(sales: DataFrame, product: DataFrame, customer: DataFrame, price: DataFrame,
              pre: DataFrame, post: DataFrame) -> DataFrame:
    """Net sales per sale: every input matched exactly, deductions on customer, product and month."""
    rows = with_amounts(with_terms(sales.join(deduction_rates(post), SALES_KEYS), product, customer, price, pre))
    return rows.select(*[c.split()[0] for c in NET_SALES_TABLE_SCHEMA.split(", ")])


def deduction_rates(post: DataFrame) -> DataFrame:
    """The post-invoice deduction rate of each customer, product and month."""
    rate = money.post_deductions("discounts_pct", "other_deductions_pct")
    return post.select(*SALES_KEYS, rate.alias("post_invoice_deductions"))


def with_terms(sales: DataFrame, product: DataFrame, customer: DataFrame, price: DataFrame, pre: DataFrame) -> DataFrame:
    """``sales``, which hold their deduction rate, with names, list price and pre-invoice discount.

    The rates come from a table as large as the sales, so they are joined before names and prices widen the rows.
    Products meet their prices, and customers their discounts, before the sales do: two joins of the sales and not four.
    """
    listed = product.select("product_code", "product", "variant").join(price, "product_code").select(
        "product_code", "fiscal_year", "product", "variant", F.col("gross_price").alias("gross_price_per_item"))
    terms = customer.select("customer_code", "market").join(pre, "customer_code").select(
        "customer_code", "fiscal_year", "market", "pre_invoice_discount_pct")
    rows = sales.select("date", "fiscal_year", "product_code", "customer_code", "sold_quantity", "post_invoice_deductions")
    return rows.join(terms, ["customer_code", "fiscal_year"]).join(listed, ["product_code", "fiscal_year"])


def with_amounts(rows: DataFrame) -> DataFrame:
    """Rows of ``with_terms`` with their gross, net invoice and net sales amounts.

    The amounts take most of a row's bytes, so tables are written with them computed after the last shuffle.
    """
    net_invoice = money.net_invoice("pre_invoice_discount_pct", "gross_total_price").cast(money.NET_INVOICE)
    return (rows.withColumn("gross_total_price", money.line_total("gross_price_per_item", "sold_quantity"))
            .withColumn("net_invoice_sales", net_invoice)
            .withColumn("net_sales", money.net_amount("post_invoice_deductions", "net_invoice_sales")))


def clean_net_sales(t: Tables, sales: DataFrame | None = None) -> DataFrame:
    """The net sales table as a lazy DataFrame over the clean inputs."""
    sales = cleaning.clean_sales(t) if sales is None else sales
    return waterfall(sales, products(t), customers(t), cleaning.clean_prices(t),
                     cleaning.clean_pre_deductions(t), cleaning.clean_post_deductions(t))


def _flag(keys: DataFrame, cols: list[str], flag: str) -> DataFrame:
    return keys.select(*cols).distinct().withColumn(flag, F.lit(True))


def join_losses(sales: DataFrame, product: DataFrame, customer: DataFrame, price: DataFrame,
                pre: DataFrame, post: DataFrame) -> DataFrame:
    """Per fiscal year of the sales rows: rows in total, and rows lacking each waterfall input.

    Each lookup is a left join to the input's distinct keys, so no row is
    multiplied; a null key never matches.
    """
    deducted = sales.join(_flag(post, SALES_KEYS, "_x"), SALES_KEYS, "left")
    return missing_inputs(deducted, product, customer, price, pre)


def missing_inputs(sales: DataFrame, product: DataFrame, customer: DataFrame, price: DataFrame, pre: DataFrame) -> DataFrame:
    """``join_losses`` of sales whose ``_x`` is null where they have no deduction."""
    rows = (
        sales.select("fiscal_year", "product_code", "customer_code", "_x")
        .join(_flag(product, ["product_code"], "_p"), "product_code", "left")
        .join(_flag(customer, ["customer_code"], "_c"), "customer_code", "left")
        .join(_flag(price, ["product_code", "fiscal_year"], "_g"), ["product_code", "fiscal_year"], "left")
        .join(_flag(pre, ["customer_code", "fiscal_year"], "_d"), ["customer_code", "fiscal_year"], "left")
    )

    def missing(flag: str):
        return F.count(F.when(F.col(flag).isNull(), F.lit(1))).cast("bigint")

    return rows.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        missing("_p").alias("no_product"), missing("_c").alias("no_customer"), missing("_g").alias("no_price"),
        missing("_d").alias("no_discount"), missing("_x").alias("no_deduction"),
    )


def build_net_sales_table(t: Tables, path: str, report_path: str, sales: DataFrame | None = None) -> DataFrame:
    """Write the net sales table partitioned by fiscal year and month, and the missing-input counts."""
    inputs = [products(t), customers(t), cleaning.once(cleaning.clean_prices(t)), cleaning.once(cleaning.clean_pre_deductions(t))]
    sales = cleaning.clean_sales(t) if sales is None else sales
    rates = deduction_rates(cleaning.clean_post_deductions(t)).withColumn("_x", F.lit(True))
    sales = cleaning.once(sales.drop("loaded_at").join(rates, SALES_KEYS, "left"))  # the one large join, for both tables
    storage.write_table(with_terms(sales.where("_x"), *inputs), path, MONTH_PARTITIONS, with_amounts)
    storage.write_table(missing_inputs(sales, *inputs), report_path)
    return storage.read_table(t.spark, path, NET_SALES_TABLE_SCHEMA)


def clean_act_est(t: Tables, sales: DataFrame | None = None, forecasts: DataFrame | None = None) -> DataFrame:
    """Clean actuals beside clean forecasts for every key present in both."""
    sales = cleaning.clean_sales(t) if sales is None else sales
    forecasts = cleaning.clean_forecasts(t) if forecasts is None else forecasts
    keys = ["date", "product_code", "customer_code"]
    return sales.select(*keys, "sold_quantity").join(forecasts.select(*keys, "forecast_quantity"), keys).select(
        "date", fiscal_year("date").alias("fiscal_year"), "product_code", "customer_code",
        "sold_quantity", "forecast_quantity")


def build_fact_act_est_table(t: Tables, path: str) -> DataFrame:
    storage.write_table(clean_act_est(t), path, MONTH_PARTITIONS)
    return storage.read_table(t.spark, path, ACT_EST_TABLE_SCHEMA)


def accuracy_report(act_est: DataFrame, customer: DataFrame) -> DataFrame:
    """Forecast error and accuracy per customer and fiscal year."""
    m = error_measures(act_est, ["customer_code", "fiscal_year"])
    return m.join(customer.select("customer_code", "customer", "market"), "customer_code").select(
        "customer_code", "fiscal_year", "customer", "market", "total_sold_quantity", "total_forecast_quantity",
        "net_err", "net_err_pct", "abs_err", "abs_err_pct", money.accuracy("abs_err_pct").alias("forecast_accuracy"))


def forecast_accuracy_report(t: Tables, path: str) -> DataFrame:
    storage.write_table(accuracy_report(clean_act_est(t), customers(t)), path, ["fiscal_year"])
    return storage.read_table(t.spark, path, ACCURACY_REPORT_SCHEMA)


def badge_refresh(sales: DataFrame, customer: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return badge_table(sales, customer, threshold, year_col="fiscal_year")


def market_badge_refresh(t: Tables, path: str, threshold: int = DEFAULT_THRESHOLD,
                         sales: DataFrame | None = None) -> DataFrame:
    """Recompute badges from clean sales and overwrite the badge table for the years present."""
    sales = cleaning.clean_sales(t) if sales is None else sales
    storage.replace_partitions(badge_refresh(sales, customers(t), threshold), path, ["fiscal_year"])
    return storage.read_table(t.spark, path, BADGE_TABLE_SCHEMA)


def top5_reports(net: DataFrame, conformed_customer: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` markets, conformed customer names and product names by net sales, per fiscal year.

    Each sale counts once in every report, so ``net`` is computed once for all three.
    """
    def entry(report: str, name: str) -> Column:
        return F.struct(F.lit(report).alias("report"), F.col(name).alias("name"))

    chains = conformed_customer.select("customer_code", entry("customer", "customer").alias("_chain"))
    entries = F.explode(F.array(entry("market", "market"), F.col("_chain"), entry("product", "product")))
    rows = net.join(chains, "customer_code", "left").select("fiscal_year", "net_sales", entries.alias("_entry")).where("_entry is not null")
    allrows = rows.groupBy("fiscal_year", "_entry.report", "_entry.name").agg(
        money.in_millions(money.money_sum("net_sales")).alias("net_sales_in_millions"))
    w = Window.partitionBy("report", "fiscal_year").orderBy(
        F.col("net_sales_in_millions").desc_nulls_last(), F.col("name").asc_nulls_last())
    return allrows.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n).select(
        "report", "fiscal_year", F.col("position").cast("int").alias("position"), "name", "net_sales_in_millions")


def yearly_top5_reports(t: Tables, path: str, net: DataFrame | None = None) -> DataFrame:
    net = clean_net_sales(t) if net is None else net
    storage.write_table(top5_reports(net, cleaning.conformed_customers(t)), path, ["fiscal_year"])
    return storage.read_table(t.spark, path, TOP5_SCHEMA)


# ---------------------------------------------------------------- runners


def build_net_sales_table_at(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_dir(spark, "build_net_sales_table")
    return build_net_sales_table(Tables(spark, base_dir), f"{root}/net_sales", f"{root}/missing_inputs")


def build_fact_act_est_table_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_fact_act_est_table(Tables(spark, base_dir), work_dir(spark, "build_fact_act_est_table"))


def forecast_accuracy_report_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_accuracy_report(Tables(spark, base_dir), work_dir(spark, "forecast_accuracy_report"))


def market_badge_refresh_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return market_badge_refresh(Tables(spark, base_dir), work_dir(spark, "market_badge_refresh"))


def yearly_top5_reports_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_top5_reports(Tables(spark, base_dir), work_dir(spark, "yearly_top5_reports"))


# Reference SQL (DuckDB): the clean inputs, the net sales table and the clean
# actuals-beside-forecasts table, as CTEs that the report checks build on.
CLEAN_CTES = """
WITH sales_pick AS (
  SELECT *, row_number() OVER (PARTITION BY date, product_code, customer_code
                               ORDER BY loaded_at DESC, sold_quantity DESC NULLS LAST) AS _pick
  FROM fact_sales_monthly
), clean_sales AS (
  SELECT date, product_code, customer_code, sold_quantity,
         CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year, loaded_at
  FROM sales_pick
  WHERE _pick = 1 AND sold_quantity >= 0
    AND product_code IN (SELECT product_code FROM dim_product)
    AND customer_code IN (SELECT customer_code FROM dim_customer)
), clean_forecasts AS (
  SELECT date, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year, product_code, customer_code,
         forecast_quantity
  FROM (SELECT date, product_code, customer_code, max(forecast_quantity) AS forecast_quantity
        FROM fact_forecast_monthly GROUP BY 1, 2, 3)
  WHERE forecast_quantity >= 0
    AND product_code IN (SELECT product_code FROM dim_product)
    AND customer_code IN (SELECT customer_code FROM dim_customer)
), clean_price AS (
  SELECT product_code, fiscal_year, max(gross_price) AS gross_price
  FROM fact_gross_price
  WHERE fiscal_year IS NOT NULL AND product_code IN (SELECT product_code FROM dim_product)
  GROUP BY product_code, fiscal_year
  HAVING count(DISTINCT gross_price) + max(CASE WHEN gross_price IS NULL THEN 1 ELSE 0 END) = 1
     AND max(gross_price) > 0
), clean_pre AS (
  SELECT customer_code, fiscal_year, max(pre_invoice_discount_pct) AS pre_invoice_discount_pct
  FROM fact_pre_invoice_deductions
  WHERE fiscal_year IS NOT NULL AND customer_code IN (SELECT customer_code FROM dim_customer)
  GROUP BY customer_code, fiscal_year
  HAVING count(DISTINCT pre_invoice_discount_pct)
         + max(CASE WHEN pre_invoice_discount_pct IS NULL THEN 1 ELSE 0 END) = 1
     AND max(pre_invoice_discount_pct) BETWEEN 0 AND 1
), clean_post AS (
  SELECT customer_code, product_code, date, max(discounts_pct) AS discounts_pct,
         max(other_deductions_pct) AS other_deductions_pct
  FROM fact_post_invoice_deductions
  WHERE product_code IN (SELECT product_code FROM dim_product)
    AND customer_code IN (SELECT customer_code FROM dim_customer)
  GROUP BY customer_code, product_code, date
  HAVING count(DISTINCT (discounts_pct, other_deductions_pct)) = 1
     AND count(discounts_pct) = count(*) AND count(other_deductions_pct) = count(*)
     AND max(discounts_pct) <= 1 AND min(discounts_pct) >= 0
     AND max(other_deductions_pct) <= 1 AND min(other_deductions_pct) >= 0
), product1 AS (
  SELECT * FROM dim_product QUALIFY row_number() OVER (
    PARTITION BY product_code ORDER BY product NULLS FIRST, division NULLS FIRST, segment NULLS FIRST,
    category NULLS FIRST, variant NULLS FIRST) = 1
), customer1 AS (
  SELECT * FROM dim_customer QUALIFY row_number() OVER (
    PARTITION BY customer_code ORDER BY customer NULLS FIRST, platform NULLS FIRST, channel NULLS FIRST,
    market NULLS FIRST, sub_zone NULLS FIRST, region NULLS FIRST) = 1
), net_base AS (
  SELECT s.date, s.fiscal_year, s.product_code, p.product, p.variant, s.customer_code, c.market,
         s.sold_quantity, g.gross_price AS gross_price_per_item,
         CAST(round(g.gross_price * s.sold_quantity, 2) AS DECIMAL(18,2)) AS gross_total_price,
         pre.pre_invoice_discount_pct,
         CAST((1 - pre.pre_invoice_discount_pct) * CAST(round(g.gross_price * s.sold_quantity, 2) AS DECIMAL(18,2))
              AS DECIMAL(30,6)) AS net_invoice_sales,
         CAST(pd.discounts_pct + pd.other_deductions_pct AS DECIMAL(7,4)) AS post_invoice_deductions
  FROM clean_sales s
  JOIN product1 p ON p.product_code = s.product_code
  JOIN customer1 c ON c.customer_code = s.customer_code
  JOIN clean_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
  JOIN clean_pre pre ON pre.customer_code = s.customer_code AND pre.fiscal_year = s.fiscal_year
  JOIN clean_post pd ON pd.customer_code = s.customer_code AND pd.product_code = s.product_code
                    AND pd.date = s.date
), net AS (
  SELECT *, CAST(round((1 - post_invoice_deductions) * CAST(net_invoice_sales AS DECIMAL(26,6)), 2)
                 AS DECIMAL(18,2)) AS net_sales
  FROM net_base
), act_est AS (
  SELECT s.date, s.fiscal_year, s.product_code, s.customer_code, s.sold_quantity, f.forecast_quantity
  FROM clean_sales s JOIN clean_forecasts f
    ON s.date = f.date AND s.product_code = f.product_code AND s.customer_code = f.customer_code
)
"""

BUILD_NET_SALES_TABLE_SQL = CLEAN_CTES + "SELECT * FROM net"

BUILD_FACT_ACT_EST_TABLE_SQL = CLEAN_CTES + "SELECT * FROM act_est"

FORECAST_ACCURACY_REPORT_SQL = CLEAN_CTES + """
SELECT a.customer_code, a.fiscal_year, c.customer, c.market,
       CAST(sum(sold_quantity) AS BIGINT) AS total_sold_quantity,
       CAST(sum(forecast_quantity) AS BIGINT) AS total_forecast_quantity,
       CAST(sum(forecast_quantity - sold_quantity) AS BIGINT) AS net_err,
       CASE WHEN sum(forecast_quantity) <> 0 THEN CAST(sum(forecast_quantity - sold_quantity) AS DOUBLE) * 100.0
            / CAST(sum(forecast_quantity) AS DOUBLE) END AS net_err_pct,
       CAST(sum(abs(forecast_quantity - sold_quantity)) AS BIGINT) AS abs_err,
       CASE WHEN sum(forecast_quantity) <> 0 THEN CAST(sum(abs(forecast_quantity - sold_quantity)) AS DOUBLE)
            * 100.0 / CAST(sum(forecast_quantity) AS DOUBLE) END AS abs_err_pct,
       CASE WHEN abs_err_pct > 100 THEN 0.0 WHEN abs_err_pct IS NOT NULL THEN 100.0 - abs_err_pct END
         AS forecast_accuracy
FROM act_est a JOIN customer1 c ON c.customer_code = a.customer_code
GROUP BY a.customer_code, a.fiscal_year, c.customer, c.market
"""

MARKET_BADGE_REFRESH_SQL = CLEAN_CTES + """
SELECT c.market, s.fiscal_year, CAST(sum(s.sold_quantity) AS BIGINT) AS total_sold_quantity,
       CASE WHEN sum(s.sold_quantity) > 5000000 THEN 'Gold' ELSE 'Silver' END AS market_badge
FROM clean_sales s JOIN customer1 c ON c.customer_code = s.customer_code
GROUP BY c.market, s.fiscal_year
"""

YEARLY_TOP5_REPORTS_SQL = CLEAN_CTES + ", conformed AS (" + cleaning.CONFORM_DIM_CUSTOMER_SQL + f"""),
grouped AS (
  SELECT 'market' AS report, fiscal_year, market AS name, {S.millions('sum(net_sales)')} AS net_sales_in_millions
  FROM net GROUP BY fiscal_year, market
  UNION ALL
  SELECT 'customer', n.fiscal_year, c.customer, {S.millions('sum(n.net_sales)')}
  FROM net n JOIN conformed c ON c.customer_code = n.customer_code GROUP BY n.fiscal_year, c.customer
  UNION ALL
  SELECT 'product', fiscal_year, product, {S.millions('sum(net_sales)')} FROM net GROUP BY fiscal_year, product
)
SELECT report, fiscal_year, position, name, net_sales_in_millions FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY report, fiscal_year
                                    ORDER BY net_sales_in_millions DESC NULLS LAST, name ASC NULLS LAST) AS INTEGER)
            AS position
  FROM grouped)
WHERE position <= 5
"""

"""Management reports over the clean net sales and forecast tables, and source audits.

The reports take the rows of the materialised tables (``net`` for net sales
per sale, ``act_est`` for actuals beside forecasts) so a data team runs them on
the stored tables; the ``*_at`` runners derive those rows from the raw tables.
Every report aggregates first and ranks or joins the small aggregate after,
so no group's rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grossnet.functions import money
from grossnet.functions import sql as S
from grossnet.functions.fiscal import fiscal_quarter
from grossnet.operators import net as net_ops
from grossnet.operators.forecast import error_measures
from grossnet.operators.net import _pre_invoice
from grossnet.operators.ranking import null_safe_join
from grossnet.plans import build, cleaning
from grossnet.sources.tables import Tables


def _sum_money(c: str, out: str) -> F.Column:
    return money.money_sum(c).alias(out)


def waterfall_by_market(net: DataFrame) -> DataFrame:
    """Gross sales, pre- and post-invoice deductions and net sales per market and fiscal year."""
    return net.groupBy("market", "fiscal_year").agg(
        _sum_money("gross_total_price", "gross_sales"),
        F.sum(F.col("gross_total_price") - F.col("net_invoice_sales")).cast("decimal(38,6)")
        .alias("pre_invoice_deductions"),
        F.sum(F.col("net_invoice_sales") - F.col("net_sales")).cast("decimal(38,6)")
        .alias("post_invoice_deductions"),
        _sum_money("net_sales", "net_sales"),
    )


def yoy_growth_by_market(net: DataFrame) -> DataFrame:
    """Net sales per market and fiscal year with the prior year's value and growth in percent."""
    yearly = net.groupBy("market", "fiscal_year").agg(_sum_money("net_sales", "net_sales"))
    prior = yearly.select("market", (F.col("fiscal_year") + 1).alias("fiscal_year"),
                          F.col("net_sales").alias("prior_net_sales"))
    out = null_safe_join(yearly, prior, ["market", "fiscal_year"], "left")
    return out.select("market", "fiscal_year", "net_sales", "prior_net_sales",
                      money.pct(F.col("net_sales") - F.col("prior_net_sales"), F.col("prior_net_sales"))
                      .alias("growth_pct"))


def top_customers_per_market(net: DataFrame, conformed_customer: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` customer chains (conformed, lower-cased names) with the highest net sales per market and year."""
    rows = net.join(conformed_customer.select("customer_code", "customer_norm"), "customer_code")
    totals = rows.groupBy("market", "fiscal_year", "customer_norm").agg(_sum_money("net_sales", "net_sales"))
    w = Window.partitionBy("market", "fiscal_year").orderBy(
        F.col("net_sales").desc_nulls_last(), F.col("customer_norm").asc_nulls_last())
    return totals.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n).select(
        "market", "fiscal_year", F.col("position").cast("int").alias("position"), "customer_norm", "net_sales")


def customer_share_of_market(net: DataFrame) -> DataFrame:
    """Each customer's net sales and share of its market's net sales per fiscal year."""
    per_customer = net.groupBy("customer_code", "fiscal_year", "market").agg(_sum_money("net_sales", "net_sales"))
    per_market = per_customer.groupBy("market", "fiscal_year").agg(
        F.sum("net_sales").alias("_market_total"))
    out = null_safe_join(per_customer, per_market, ["market", "fiscal_year"])
    return out.select("customer_code", "fiscal_year", "market", "net_sales",
                      money.pct("net_sales", "_market_total").alias("share_pct"))


def cumulative_by_month(net: DataFrame) -> DataFrame:
    """Net sales per month with the running total since the start of its fiscal year."""
    monthly = net.groupBy("date", "fiscal_year").agg(_sum_money("net_sales", "net_sales"))
    w = Window.partitionBy("fiscal_year").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("ytd_net_sales", F.sum("net_sales").over(w).cast(money.MONEY_SUM)).select(
        "date", "fiscal_year", "net_sales", "ytd_net_sales").orderBy("date")


def accuracy_by(act_est: DataFrame, keys: list[str]) -> DataFrame:
    """Forecast totals, errors and accuracy per ``keys`` group."""
    m = error_measures(act_est, keys)
    return m.select(*keys, "total_forecast_quantity", "net_err", "abs_err", "abs_err_pct",
                    money.accuracy("abs_err_pct").alias("forecast_accuracy"))


def accuracy_by_market(act_est: DataFrame, customer: DataFrame) -> DataFrame:
    rows = act_est.join(customer.select("customer_code", "market"), "customer_code")
    return accuracy_by(rows, ["market", "fiscal_year"])


def bias_by_month(act_est: DataFrame) -> DataFrame:
    """Company-wide forecast bias per month."""
    m = error_measures(act_est, ["date", "fiscal_year"])
    return m.select("date", "fiscal_year", "total_sold_quantity", "total_forecast_quantity", "net_err",
                    "net_err_pct").orderBy("date")


def deduction_fanout(t: Tables) -> DataFrame:
    """How far matching deductions on product and month alone multiplies sales, per fiscal year.

    The product-and-month match is measured without materialising its
    fan-out: deduction rows are first counted per product, month and rate, and
    each sale is joined to those counts, so its net sales at each rate are
    computed once and weighted by how many deduction rows carry that rate.
    """
    pre = _pre_invoice(t).withColumn(
        "net_invoice_sales",
        money.net_invoice("pre_invoice_discount_pct", "gross_total_price").cast(money.NET_INVOICE))
    post = t["fact_post_invoice_deductions"]
    rate = money.post_deductions("discounts_pct", "other_deductions_pct")
    rates = post.groupBy("product_code", "date", rate.alias("_rate")).agg(F.count(F.lit(1)).alias("_copies"))
    wide = pre.join(rates, ["product_code", "date"]).select(
        "fiscal_year", "_copies", money.net_amount("_rate", "net_invoice_sales").alias("_net"))
    wide_totals = wide.groupBy("fiscal_year").agg(
        F.sum("_copies").cast("bigint").alias("product_month_rows"),
        F.sum(F.col("_net") * F.col("_copies")).cast(money.MONEY_SUM).alias("product_month_net_sales"))
    narrow = pre.join(post.select("customer_code", "product_code", "date", rate.alias("_rate")),
                      ["customer_code", "product_code", "date"]).select(
        "fiscal_year", money.net_amount("_rate", "net_invoice_sales").alias("_net"))
    narrow_totals = narrow.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_grain_rows"),
        _sum_money("_net", "customer_grain_net_sales"))
    pre_totals = pre.groupBy("fiscal_year").agg(F.count(F.lit(1)).cast("bigint").alias("pre_rows"))
    out = pre_totals.join(wide_totals, "fiscal_year", "left").join(narrow_totals, "fiscal_year", "left")
    return out.select(
        "fiscal_year", "pre_rows",
        F.coalesce("product_month_rows", F.lit(0)).cast("bigint").alias("product_month_rows"),
        F.coalesce("customer_grain_rows", F.lit(0)).cast("bigint").alias("customer_grain_rows"),
        "product_month_net_sales", "customer_grain_net_sales")


def name_collisions(t: Tables) -> DataFrame:
    """Conformed customer names held by several codes, or by codes whose stored names differ."""
    stored = build.customers(t).select("customer_code", F.col("customer").alias("_stored"))
    conformed = cleaning.conformed_customers(t).join(stored, "customer_code")
    g = conformed.where(F.col("customer_norm").isNotNull()).groupBy("customer_norm").agg(
        F.count_distinct("customer_code").cast("bigint").alias("code_count"),
        F.count_distinct("_stored").cast("bigint").alias("spelling_count"),
        F.count_distinct("market").cast("bigint").alias("market_count"))
    return g.where((F.col("code_count") >= 2) | (F.col("spelling_count") >= 2))


def price_change(prices: DataFrame) -> DataFrame:
    """Year-over-year change of each product's list price."""
    prior = prices.select("product_code", (F.col("fiscal_year") + 1).alias("fiscal_year"),
                          F.col("gross_price").alias("prior_price"))
    out = prices.join(prior, ["product_code", "fiscal_year"], "left")
    return out.select("product_code", "fiscal_year", "gross_price", "prior_price",
                      money.pct(F.col("gross_price") - F.col("prior_price"), F.col("prior_price"))
                      .alias("change_pct"))


def sales_join_loss(t: Tables) -> DataFrame:
    """Raw sales rows per stored fiscal year that the waterfall's inner joins drop, by missing input."""
    return build.join_losses(
        t["fact_sales_monthly"], t["dim_product"], t["dim_customer"], t["fact_gross_price"],
        t["fact_pre_invoice_deductions"], t["fact_post_invoice_deductions"])


def channel_mix(net: DataFrame, customer: DataFrame) -> DataFrame:
    """Net sales per fiscal year, channel and platform, with each one's share of the year's net sales."""
    rows = net.select("customer_code", "fiscal_year", "net_sales").join(
        customer.select("customer_code", "channel", "platform"), "customer_code")
    per_mix = rows.groupBy("fiscal_year", "channel", "platform").agg(_sum_money("net_sales", "net_sales"))
    per_year = per_mix.groupBy("fiscal_year").agg(F.sum("net_sales").alias("_year_total"))
    out = per_mix.join(per_year, "fiscal_year")
    return out.select("fiscal_year", "channel", "platform", "net_sales",
                      money.pct("net_sales", "_year_total").alias("share_pct"))


def customer_retention(sales: DataFrame, customer: DataFrame) -> DataFrame:
    """Buying customers per market and fiscal year: how many stayed from the prior year, are new, or left.

    A customer buys in a year when its sold quantity that year is above zero.
    Customers who bought in the prior year but not in this one count as lost in
    this year, for every year in which any customer buys.  Only one row per
    customer and year is shuffled after the partial aggregation.
    """
    active = sales.groupBy("customer_code", "fiscal_year").agg(F.sum("sold_quantity").alias("_qty")).where(
        F.col("_qty") > 0).select("customer_code", "fiscal_year", F.lit(True).alias("_now"))
    prior = active.select("customer_code", (F.col("fiscal_year") + 1).alias("fiscal_year"),
                          F.lit(True).alias("_before"))
    prior = prior.join(active.select("fiscal_year").distinct(), "fiscal_year", "left_semi")
    pairs = active.join(prior, ["customer_code", "fiscal_year"], "full")
    pairs = pairs.join(customer.select("customer_code", "market"), "customer_code")
    now, before = F.coalesce("_now", F.lit(False)), F.coalesce("_before", F.lit(False))

    def count_if(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    g = pairs.groupBy("market", "fiscal_year").agg(
        count_if(now).alias("customers"), count_if(now & before).alias("retained"),
        count_if(now & ~before).alias("new_customers"), count_if(~now & before).alias("lost"),
        count_if(before).alias("_prior_customers"))
    return g.select("market", "fiscal_year", "customers", "retained", "new_customers", "lost",
                    money.pct("retained", "_prior_customers").alias("retention_pct"))


def accuracy_by_quarter(act_est: DataFrame) -> DataFrame:
    """Forecast error and accuracy per customer, fiscal year and fiscal quarter."""
    rows = act_est.withColumn("fiscal_quarter", fiscal_quarter("date"))
    return accuracy_by(rows, ["customer_code", "fiscal_year", "fiscal_quarter"])


def price_volume_mix(sales: DataFrame, prices: DataFrame, customer: DataFrame) -> DataFrame:
    """Split each market's change in gross sales from the prior fiscal year into volume, price and mix.

    With R and Q a market's gross sales and quantity in a year, and r, q one
    product's, the bridge from the prior year (0) to this one (1) is

        volume = (Q1 - Q0) * R0 / Q0              more units at last year's average price
        price  = sum of r1 - q1 * r0 / q0         over products sold in both years
        mix    = (R1 - R0) - volume - price       the shift between products, new and dropped ones included

    Volume and price are rounded to cents and mix is the exact remainder, so
    the three effects add up to the change.  The effects are null when the market sold nothing the year before.  Sales
    are priced with the year's list price; a sale without one is left out, as
    in every gross sales report.
    """
    rows = sales.join(prices, ["product_code", "fiscal_year"]).join(
        customer.select("customer_code", "market"), "customer_code")
    per_product = rows.groupBy("market", "fiscal_year", "product_code").agg(
        F.sum("sold_quantity").cast("bigint").alias("q"),
        money.money_sum(money.line_total("gross_price", "sold_quantity")).alias("r"))
    totals = per_product.groupBy("market", "fiscal_year").agg(
        F.sum("q").cast("bigint").alias("sold_quantity"), F.sum("r").cast(money.MONEY_SUM).alias("gross_sales"))
    prior = totals.select("market", (F.col("fiscal_year") + 1).alias("fiscal_year"),
                          F.col("sold_quantity").alias("prior_sold_quantity"),
                          F.col("gross_sales").alias("prior_gross_sales"))
    before = per_product.where(F.col("q") > 0).select(
        "market", (F.col("fiscal_year") + 1).alias("fiscal_year"), "product_code",
        F.col("q").alias("q0"), F.col("r").alias("r0"))
    both = null_safe_join(per_product.where(F.col("q") > 0), before, ["market", "fiscal_year", "product_code"])
    d = "double"
    effect = F.round(F.col("r").cast(d) - F.col("q").cast(d) * F.col("r0").cast(d) / F.col("q0").cast(d), 6)
    price = both.groupBy("market", "fiscal_year").agg(F.sum(effect.cast("decimal(28,6)")).alias("_price"))  # exact in any order of rows
    out = null_safe_join(null_safe_join(totals, prior, ["market", "fiscal_year"], "left"), price,
                         ["market", "fiscal_year"], "left")
    has_prior = F.col("prior_sold_quantity") > 0

    def cents(c: Column) -> Column:
        return F.round(c, 2).cast(money.MONEY_SUM)

    volume = F.when(has_prior, cents((F.col("sold_quantity") - F.col("prior_sold_quantity")).cast(d)
                                     * F.col("prior_gross_sales").cast(d) / F.col("prior_sold_quantity").cast(d)))
    price_effect = F.when(has_prior, cents(F.coalesce(F.col("_price"), F.lit(0))))
    out = out.select("market", "fiscal_year", "prior_gross_sales", "gross_sales", "prior_sold_quantity",
                     "sold_quantity", volume.alias("volume_effect"), price_effect.alias("price_effect"))
    change = F.col("gross_sales") - F.col("prior_gross_sales")
    return out.withColumn("mix_effect", (change - F.col("volume_effect") - F.col("price_effect")).cast(money.MONEY_SUM))


def discount_outliers(pre: DataFrame, customer: DataFrame, cutoff: float = 3.5) -> DataFrame:
    """Customers whose pre-invoice discount rate is far above their market's typical rate for the year.

    The typical rate is the market's median rate that fiscal year, and the
    spread is the median absolute deviation (MAD) from it.  A customer is an
    outlier when its modified z-score, 0.6745 * (rate - median) / MAD, is above
    ``cutoff`` (3.5 is the usual choice), or, when MAD is 0 because at least
    half the market shares one rate, when its rate is above that rate.  The
    score is null in that case.

    Both medians are exact.  Rates have four decimals, so each market's median
    aggregate holds at most 10,001 distinct values however many customers it
    has, and it is partially aggregated before the shuffle.  The median is a
    multiple of 0.00005 and the MAD of 0.000025, so they are rounded to 5 and
    6 decimals to drop the floating-point noise of the interpolation.
    """
    keys = ["market", "fiscal_year"]
    rates = pre.join(customer.select("customer_code", "customer", "market"), "customer_code").select(
        "market", "fiscal_year", "customer_code", "customer", "pre_invoice_discount_pct",
        F.col("pre_invoice_discount_pct").cast("double").alias("_rate"))
    medians = rates.groupBy(*keys).agg(F.round(F.median("_rate"), 5).alias("market_median_pct"))
    rated = null_safe_join(rates, medians, keys)
    spread = rated.groupBy(*keys).agg(
        F.round(F.median(F.abs(F.col("_rate") - F.col("market_median_pct"))), 6).alias("market_mad_pct"))
    out = null_safe_join(rated, spread, keys)
    excess = F.col("_rate") - F.col("market_median_pct")
    mad = F.col("market_mad_pct")
    z = F.when(mad > 0, F.lit(0.6745) * excess / mad)
    out = out.withColumn("robust_z", z).where(
        F.when(mad > 0, F.col("robust_z") > cutoff).otherwise(excess > 0))
    return out.select("market", "fiscal_year", "customer_code", "customer", "pre_invoice_discount_pct",
                      "market_median_pct", "market_mad_pct", "robust_z").orderBy(
        F.col("fiscal_year").asc_nulls_last(), F.col("market").asc_nulls_last(),
        F.col("robust_z").desc_nulls_first(), F.col("customer_code").asc_nulls_last())


# ---------------------------------------------------------------- runners


def _net(spark: SparkSession, base_dir: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, base_dir)
    return t, build.clean_net_sales(t)


def gross_to_net_waterfall_by_market_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return waterfall_by_market(_net(spark, base_dir)[1])


def net_sales_yoy_growth_by_market_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return yoy_growth_by_market(_net(spark, base_dir)[1])


def top_customers_per_market_at(spark: SparkSession, base_dir: str) -> DataFrame:
    t, net = _net(spark, base_dir)
    return top_customers_per_market(net, cleaning.conformed_customers(t))


def customer_share_of_market_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_share_of_market(_net(spark, base_dir)[1])


def cumulative_net_sales_by_month_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return cumulative_by_month(_net(spark, base_dir)[1])


def forecast_accuracy_by_market_at(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return accuracy_by_market(build.clean_act_est(t), build.customers(t))


def forecast_accuracy_by_product_at(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return accuracy_by(build.clean_act_est(t), ["product_code", "fiscal_year"])


def forecast_bias_by_month_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return bias_by_month(build.clean_act_est(Tables(spark, base_dir)))


def deduction_fanout_audit_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return deduction_fanout(Tables(spark, base_dir))


def customer_name_collisions_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_collisions(Tables(spark, base_dir))


def gross_price_change_by_product_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_change(cleaning.clean_prices(Tables(spark, base_dir)))


def sales_join_loss_audit_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_join_loss(Tables(spark, base_dir))



def net_sales_by_channel_and_platform_at(spark: SparkSession, base_dir: str) -> DataFrame:
    t, net = _net(spark, base_dir)
    return channel_mix(net, build.customers(t))


def customer_retention_by_market_at(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_retention(cleaning.clean_sales(t), build.customers(t))


def forecast_accuracy_by_quarter_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return accuracy_by_quarter(build.clean_act_est(Tables(spark, base_dir)))


def gross_sales_price_volume_mix_at(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return price_volume_mix(cleaning.clean_sales(t), cleaning.clean_prices(t), build.customers(t))


def pre_invoice_discount_outliers_at(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return discount_outliers(cleaning.clean_pre_deductions(t), build.customers(t))


# Reference SQL (DuckDB) for the reports, on the clean CTEs of the build jobs.
GROSS_TO_NET_WATERFALL_BY_MARKET_SQL = build.CLEAN_CTES + """
SELECT market, fiscal_year, CAST(sum(gross_total_price) AS DECIMAL(28,2)) AS gross_sales,
       CAST(sum(gross_total_price - net_invoice_sales) AS DECIMAL(38,6)) AS pre_invoice_deductions,
       CAST(sum(net_invoice_sales - net_sales) AS DECIMAL(38,6)) AS post_invoice_deductions,
       CAST(sum(net_sales) AS DECIMAL(28,2)) AS net_sales
FROM net GROUP BY market, fiscal_year
"""

NET_SALES_YOY_GROWTH_BY_MARKET_SQL = build.CLEAN_CTES + """
, yearly AS (SELECT market, fiscal_year, CAST(sum(net_sales) AS DECIMAL(28,2)) AS net_sales
             FROM net GROUP BY market, fiscal_year)
SELECT y.market, y.fiscal_year, y.net_sales, p.net_sales AS prior_net_sales,
       CASE WHEN p.net_sales <> 0 THEN CAST(y.net_sales - p.net_sales AS DOUBLE) * 100.0
            / CAST(p.net_sales AS DOUBLE) END AS growth_pct
FROM yearly y LEFT JOIN yearly p ON p.market IS NOT DISTINCT FROM y.market AND p.fiscal_year = y.fiscal_year - 1
"""

CUSTOMER_SHARE_OF_MARKET_SQL = build.CLEAN_CTES + """
, per_customer AS (SELECT customer_code, fiscal_year, market, CAST(sum(net_sales) AS DECIMAL(28,2)) AS net_sales
                   FROM net GROUP BY customer_code, fiscal_year, market)
SELECT customer_code, fiscal_year, market, net_sales,
       CASE WHEN sum(net_sales) OVER (PARTITION BY market, fiscal_year) <> 0
            THEN CAST(net_sales AS DOUBLE) * 100.0
                 / CAST(sum(net_sales) OVER (PARTITION BY market, fiscal_year) AS DOUBLE) END AS share_pct
FROM per_customer
"""

CUMULATIVE_NET_SALES_BY_MONTH_SQL = build.CLEAN_CTES + """
, monthly AS (SELECT date, fiscal_year, CAST(sum(net_sales) AS DECIMAL(28,2)) AS net_sales
              FROM net GROUP BY date, fiscal_year)
SELECT date, fiscal_year, net_sales,
       CAST(sum(net_sales) OVER (PARTITION BY fiscal_year ORDER BY date) AS DECIMAL(28,2)) AS ytd_net_sales
FROM monthly ORDER BY date
"""

_ACCURACY_COLUMNS = """
       CAST(sum(forecast_quantity) AS BIGINT) AS total_forecast_quantity,
       CAST(sum(forecast_quantity - sold_quantity) AS BIGINT) AS net_err,
       CAST(sum(abs(forecast_quantity - sold_quantity)) AS BIGINT) AS abs_err,
       CASE WHEN sum(forecast_quantity) <> 0 THEN CAST(sum(abs(forecast_quantity - sold_quantity)) AS DOUBLE)
            * 100.0 / CAST(sum(forecast_quantity) AS DOUBLE) END AS abs_err_pct,
       CASE WHEN abs_err_pct > 100 THEN 0.0 WHEN abs_err_pct IS NOT NULL THEN 100.0 - abs_err_pct END
         AS forecast_accuracy
"""

FORECAST_ACCURACY_BY_MARKET_SQL = build.CLEAN_CTES + f"""
SELECT c.market, a.fiscal_year, {_ACCURACY_COLUMNS}
FROM act_est a JOIN customer1 c ON c.customer_code = a.customer_code
GROUP BY c.market, a.fiscal_year
"""

FORECAST_ACCURACY_BY_PRODUCT_SQL = build.CLEAN_CTES + f"""
SELECT product_code, fiscal_year, {_ACCURACY_COLUMNS}
FROM act_est GROUP BY product_code, fiscal_year
"""

FORECAST_BIAS_BY_MONTH_SQL = build.CLEAN_CTES + """
SELECT date, fiscal_year, CAST(sum(sold_quantity) AS BIGINT) AS total_sold_quantity,
       CAST(sum(forecast_quantity) AS BIGINT) AS total_forecast_quantity,
       CAST(sum(forecast_quantity - sold_quantity) AS BIGINT) AS net_err,
       CASE WHEN sum(forecast_quantity) <> 0 THEN CAST(sum(forecast_quantity - sold_quantity) AS DOUBLE) * 100.0
            / CAST(sum(forecast_quantity) AS DOUBLE) END AS net_err_pct
FROM act_est GROUP BY date, fiscal_year ORDER BY date
"""

GROSS_PRICE_CHANGE_BY_PRODUCT_SQL = build.CLEAN_CTES + """
SELECT g.product_code, g.fiscal_year, g.gross_price, p.gross_price AS prior_price,
       CASE WHEN p.gross_price <> 0 THEN CAST(g.gross_price - p.gross_price AS DOUBLE) * 100.0
            / CAST(p.gross_price AS DOUBLE) END AS change_pct
FROM clean_price g LEFT JOIN clean_price p ON p.product_code = g.product_code AND p.fiscal_year = g.fiscal_year - 1
"""

SALES_JOIN_LOSS_AUDIT_SQL = """
SELECT s.fiscal_year, CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_code = s.product_code))
       AS BIGINT) AS no_product,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_code = s.customer_code))
       AS BIGINT) AS no_customer,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fact_gross_price g
       WHERE g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year)) AS BIGINT) AS no_price,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fact_pre_invoice_deductions d
       WHERE d.customer_code = s.customer_code AND d.fiscal_year = s.fiscal_year)) AS BIGINT) AS no_discount,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fact_post_invoice_deductions x
       WHERE x.customer_code = s.customer_code AND x.product_code = s.product_code AND x.date = s.date))
       AS BIGINT) AS no_deduction
FROM fact_sales_monthly s GROUP BY s.fiscal_year
"""

DEDUCTION_FANOUT_AUDIT_SQL = f"""
WITH pre AS ({net_ops.PRE_INVOICE_SALES_SQL.replace('ORDER BY s.date', '')}),
wide AS (SELECT pre.fiscal_year, {S.net_amount(S.post_deductions('pd.discounts_pct', 'pd.other_deductions_pct'),
                                               S.net_invoice('pre.pre_invoice_discount_pct', 'pre.gross_total_price'))}
                AS net_sales
         FROM pre JOIN fact_post_invoice_deductions pd ON pre.product_code = pd.product_code AND pre.date = pd.date),
narrow AS (SELECT pre.fiscal_year, {S.net_amount(S.post_deductions('pd.discounts_pct', 'pd.other_deductions_pct'),
                                                 S.net_invoice('pre.pre_invoice_discount_pct', 'pre.gross_total_price'))}
                  AS net_sales
           FROM pre JOIN fact_post_invoice_deductions pd ON pre.customer_code = pd.customer_code
                AND pre.product_code = pd.product_code AND pre.date = pd.date),
p AS (SELECT fiscal_year, count(*) AS n FROM pre GROUP BY 1),
w AS (SELECT fiscal_year, count(*) AS n, sum(net_sales) AS s FROM wide GROUP BY 1),
c AS (SELECT fiscal_year, count(*) AS n, sum(net_sales) AS s FROM narrow GROUP BY 1)
SELECT p.fiscal_year, CAST(p.n AS BIGINT) AS pre_rows, CAST(coalesce(w.n, 0) AS BIGINT) AS product_month_rows,
       CAST(coalesce(c.n, 0) AS BIGINT) AS customer_grain_rows,
       CAST(w.s AS DECIMAL(28,2)) AS product_month_net_sales, CAST(c.s AS DECIMAL(28,2)) AS customer_grain_net_sales
FROM p LEFT JOIN w ON w.fiscal_year = p.fiscal_year LEFT JOIN c ON c.fiscal_year = p.fiscal_year
"""

CUSTOMER_NAME_COLLISIONS_SQL = "WITH conformed AS (" + cleaning.CONFORM_DIM_CUSTOMER_SQL + """),
stored AS (
  SELECT * FROM dim_customer QUALIFY row_number() OVER (
    PARTITION BY customer_code ORDER BY customer NULLS FIRST, platform NULLS FIRST, channel NULLS FIRST,
    market NULLS FIRST, sub_zone NULLS FIRST, region NULLS FIRST) = 1
)
SELECT c.customer_norm, CAST(count(DISTINCT c.customer_code) AS BIGINT) AS code_count,
       CAST(count(DISTINCT s.customer) AS BIGINT) AS spelling_count,
       CAST(count(DISTINCT c.market) AS BIGINT) AS market_count
FROM conformed c JOIN stored s USING (customer_code)
WHERE c.customer_norm IS NOT NULL
GROUP BY c.customer_norm
HAVING count(DISTINCT c.customer_code) >= 2 OR count(DISTINCT s.customer) >= 2
"""

TOP_CUSTOMERS_PER_MARKET_SQL = build.CLEAN_CTES + ", conformed AS (" + cleaning.CONFORM_DIM_CUSTOMER_SQL + """),
totals AS (
  SELECT n.market, n.fiscal_year, c.customer_norm, CAST(sum(n.net_sales) AS DECIMAL(28,2)) AS net_sales
  FROM net n JOIN conformed c ON c.customer_code = n.customer_code
  GROUP BY n.market, n.fiscal_year, c.customer_norm
)
SELECT market, fiscal_year, position, customer_norm, net_sales FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY market, fiscal_year
                                    ORDER BY net_sales DESC NULLS LAST, customer_norm ASC NULLS LAST) AS INTEGER)
            AS position
  FROM totals)
WHERE position <= 3
"""

NET_SALES_BY_CHANNEL_AND_PLATFORM_SQL = build.CLEAN_CTES + """
, per_mix AS (SELECT n.fiscal_year, c.channel, c.platform, CAST(sum(n.net_sales) AS DECIMAL(28,2)) AS net_sales
              FROM net n JOIN customer1 c ON c.customer_code = n.customer_code
              GROUP BY n.fiscal_year, c.channel, c.platform)
SELECT fiscal_year, channel, platform, net_sales,
       CASE WHEN sum(net_sales) OVER (PARTITION BY fiscal_year) <> 0
            THEN CAST(net_sales AS DOUBLE) * 100.0
                 / CAST(sum(net_sales) OVER (PARTITION BY fiscal_year) AS DOUBLE) END AS share_pct
FROM per_mix
"""

CUSTOMER_RETENTION_BY_MARKET_SQL = build.CLEAN_CTES + """
, active AS (SELECT customer_code, fiscal_year FROM clean_sales
             GROUP BY customer_code, fiscal_year HAVING sum(sold_quantity) > 0),
years AS (SELECT DISTINCT fiscal_year FROM active),
pairs AS (
  SELECT c.customer_code, y.fiscal_year,
         EXISTS (SELECT 1 FROM active a WHERE a.customer_code = c.customer_code AND a.fiscal_year = y.fiscal_year)
           AS now_buys,
         EXISTS (SELECT 1 FROM active a WHERE a.customer_code = c.customer_code
                 AND a.fiscal_year = y.fiscal_year - 1) AS bought_before
  FROM (SELECT DISTINCT customer_code FROM active) c CROSS JOIN years y
)
SELECT cu.market, p.fiscal_year,
       CAST(count(*) FILTER (WHERE now_buys) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE now_buys AND bought_before) AS BIGINT) AS retained,
       CAST(count(*) FILTER (WHERE now_buys AND NOT bought_before) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE bought_before AND NOT now_buys) AS BIGINT) AS lost,
       CASE WHEN count(*) FILTER (WHERE bought_before) <> 0
            THEN CAST(count(*) FILTER (WHERE now_buys AND bought_before) AS DOUBLE) * 100.0
                 / CAST(count(*) FILTER (WHERE bought_before) AS DOUBLE) END AS retention_pct
FROM pairs p JOIN customer1 cu ON cu.customer_code = p.customer_code
WHERE now_buys OR bought_before
GROUP BY cu.market, p.fiscal_year
"""

FORECAST_ACCURACY_BY_QUARTER_SQL = build.CLEAN_CTES + f"""
SELECT customer_code, fiscal_year, 'Q' || CAST(quarter(date + INTERVAL 4 MONTH) AS VARCHAR) AS fiscal_quarter,
       {_ACCURACY_COLUMNS}
FROM act_est GROUP BY customer_code, fiscal_year, fiscal_quarter
"""

GROSS_SALES_PRICE_VOLUME_MIX_SQL = build.CLEAN_CTES + """
, per AS (SELECT c.market, s.fiscal_year, s.product_code, CAST(sum(s.sold_quantity) AS BIGINT) AS q,
                 CAST(sum(CAST(round(g.gross_price * s.sold_quantity, 2) AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS r
          FROM clean_sales s JOIN customer1 c ON c.customer_code = s.customer_code
          JOIN clean_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
          GROUP BY c.market, s.fiscal_year, s.product_code),
tot AS (SELECT market, fiscal_year, CAST(sum(q) AS BIGINT) AS q, CAST(sum(r) AS DECIMAL(28,2)) AS r
        FROM per GROUP BY market, fiscal_year),
price AS (SELECT a.market, a.fiscal_year,
                 sum(CAST(round(CAST(a.r AS DOUBLE) - CAST(a.q AS DOUBLE) * CAST(b.r AS DOUBLE) / CAST(b.q AS DOUBLE), 6)
                     AS DECIMAL(28,6))) AS p
          FROM per a JOIN per b ON b.market IS NOT DISTINCT FROM a.market AND b.product_code = a.product_code
                                AND b.fiscal_year = a.fiscal_year - 1
          WHERE a.q > 0 AND b.q > 0 GROUP BY a.market, a.fiscal_year),
bridge AS (
  SELECT t.market, t.fiscal_year, p.r AS prior_gross_sales, t.r AS gross_sales, p.q AS prior_sold_quantity,
         t.q AS sold_quantity,
         CASE WHEN p.q > 0 THEN CAST(round(CAST(t.q - p.q AS DOUBLE) * CAST(p.r AS DOUBLE) / CAST(p.q AS DOUBLE), 2)
                                     AS DECIMAL(28,2)) END AS volume_effect,
         CASE WHEN p.q > 0 THEN CAST(round(coalesce(x.p, 0), 2) AS DECIMAL(28,2)) END AS price_effect
  FROM tot t LEFT JOIN tot p ON p.market IS NOT DISTINCT FROM t.market AND p.fiscal_year = t.fiscal_year - 1
  LEFT JOIN price x ON x.market IS NOT DISTINCT FROM t.market AND x.fiscal_year = t.fiscal_year)
SELECT *, CAST(gross_sales - prior_gross_sales - volume_effect - price_effect AS DECIMAL(28,2)) AS mix_effect
FROM bridge
"""

PRE_INVOICE_DISCOUNT_OUTLIERS_SQL = build.CLEAN_CTES + """
, rates AS (SELECT c.market, p.fiscal_year, p.customer_code, c.customer, p.pre_invoice_discount_pct,
                   CAST(p.pre_invoice_discount_pct AS DOUBLE) AS rate
            FROM clean_pre p JOIN customer1 c ON c.customer_code = p.customer_code),
med AS (SELECT market, fiscal_year, round(median(rate), 5) AS market_median_pct FROM rates GROUP BY ALL),
rated AS (SELECT r.*, m.market_median_pct FROM rates r JOIN med m
          ON m.market IS NOT DISTINCT FROM r.market AND m.fiscal_year IS NOT DISTINCT FROM r.fiscal_year),
mad AS (SELECT market, fiscal_year, round(median(abs(rate - market_median_pct)), 6) AS market_mad_pct
        FROM rated GROUP BY ALL),
scored AS (SELECT r.market, r.fiscal_year, r.customer_code, r.customer, r.pre_invoice_discount_pct,
                  r.market_median_pct, d.market_mad_pct, r.rate - r.market_median_pct AS excess,
                  CASE WHEN d.market_mad_pct > 0
                       THEN 0.6745 * (r.rate - r.market_median_pct) / d.market_mad_pct END AS robust_z
           FROM rated r JOIN mad d
           ON d.market IS NOT DISTINCT FROM r.market AND d.fiscal_year IS NOT DISTINCT FROM r.fiscal_year)
SELECT market, fiscal_year, customer_code, customer, pre_invoice_discount_pct, market_median_pct,
       market_mad_pct, robust_z
FROM scored
WHERE CASE WHEN market_mad_pct > 0 THEN robust_z > 3.5 ELSE excess > 0 END
ORDER BY fiscal_year NULLS LAST, market NULLS LAST, robust_z DESC NULLS FIRST, customer_code NULLS LAST
"""

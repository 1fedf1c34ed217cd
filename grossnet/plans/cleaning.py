"""Load raw tables into clean tables, with rejected keys quarantined with a reason.

Raw sales arrive monthly and are restated: the same (date, product, customer)
key may be sent again later with a corrected quantity.  The clean sales table
keeps, per key, the row that arrived last (``loaded_at``), ties going to the
greater quantity.  Exact repeats therefore change nothing.  A key whose
surviving row fails validation is left out and listed in the quarantine table,
so it can be corrected at the source.

The survivor is picked with one aggregation, ``max(struct(loaded_at,
sold_quantity))``, which Spark combines partially before the shuffle, so a hot
customer costs no more than any other.  The rule is a maximum, so it does not
depend on row order or on how the rows are split into batches, which is what
makes the incremental and streaming loads equal to a full reload.

Prices and deduction rates are loaded the same way: exact repeats collapse,
and a key with conflicting or out-of-range values is rejected, never guessed.
Dimensions are conformed to one row per code, with names in one spelling.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.fiscal import fiscal_year
from grossnet.plans import storage
from grossnet.session import work_dir
from grossnet.sources.tables import SCHEMAS, Tables

SALES_KEYS = ["date", "product_code", "customer_code"]
CLEAN_SALES_SCHEMA = SCHEMAS["fact_sales_monthly"]
SALES_QUARANTINE_SCHEMA = (
    "date date, product_code string, customer_code bigint, sold_quantity bigint, "
    "loaded_at timestamp, reason string"
)
CLEAN_FORECAST_SCHEMA = (
    "date date, fiscal_year int, product_code string, customer_code bigint, forecast_quantity bigint"
)
CLEAN_PRICE_SCHEMA = SCHEMAS["fact_gross_price"]
CLEAN_PRE_SCHEMA = SCHEMAS["fact_pre_invoice_deductions"]
CLEAN_POST_SCHEMA = SCHEMAS["fact_post_invoice_deductions"]
CONFORMED_CUSTOMER_SCHEMA = (
    "customer_code bigint, customer string, customer_norm string, platform string, channel string, "
    "market string, sub_zone string, region string"
)
CONFORMED_PRODUCT_SCHEMA = SCHEMAS["dim_product"]
# Sales and forecast tables are partitioned by fiscal year and then month, so a
# late or restated month can be rewritten without touching the rest of its year.
MONTH_PARTITIONS = ["fiscal_year", "date"]


def known(codes: DataFrame, col: str, flag: str) -> DataFrame:
    return codes.select(col).where(F.col(col).isNotNull()).distinct().withColumn(flag, F.lit(True))


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    out = None
    for cond, reason in checks:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


# ---------------------------------------------------------------- sales


def sales_survivors(raw_sales: DataFrame) -> DataFrame:
    """One row per (date, product_code, customer_code): the latest arrival, ties to the larger quantity."""
    latest = F.max(F.struct("loaded_at", "sold_quantity")).alias("_latest")
    return raw_sales.groupBy(*SALES_KEYS).agg(latest).select(
        *SALES_KEYS, F.col("_latest.sold_quantity").alias("sold_quantity"),
        F.col("_latest.loaded_at").alias("loaded_at"))


def judge_sales(survivors: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Survivors with ``reason``, the first failed check, or null when the row is valid."""
    rows = (survivors.join(known(products, "product_code", "_has_product"), "product_code", "left")
            .join(known(customers, "customer_code", "_has_customer"), "customer_code", "left"))
    q = F.col("sold_quantity")
    reason = first_failure([
        (q.isNull(), "null_quantity"),
        (q < 0, "negative_quantity"),
        (F.col("_has_product").isNull(), "unknown_product"),
        (F.col("_has_customer").isNull(), "unknown_customer"),
    ])
    return rows.select(*SALES_KEYS, "sold_quantity", "loaded_at", reason.alias("reason"))


def clean_sales_rows(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNull()).select(
        "date", "product_code", "customer_code", "sold_quantity",
        fiscal_year("date").alias("fiscal_year"), "loaded_at")


def quarantined_sales_rows(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).select(
        "date", "product_code", "customer_code", "sold_quantity", "loaded_at", "reason")


def clean_sales(t: Tables) -> DataFrame:
    """The clean sales table as a lazy DataFrame: one valid row per key."""
    judged = judge_sales(sales_survivors(t["fact_sales_monthly"]), t["dim_product"], t["dim_customer"])
    return clean_sales_rows(judged)


def sales_quarantine(t: Tables) -> DataFrame:
    """Sales keys whose surviving row fails validation, with the reason."""
    judged = judge_sales(sales_survivors(t["fact_sales_monthly"]), t["dim_product"], t["dim_customer"])
    return quarantined_sales_rows(judged)


def once(judged: DataFrame) -> DataFrame:
    """``judged`` computed once and stored as compressed columns, for the clean table and the quarantine."""
    spark = judged.sparkSession
    path = work_dir(spark, "rows")
    judged.write.parquet(path)
    return spark.read.schema(judged.schema).parquet(path)


def load_sales_monthly(t: Tables, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the clean sales table and its quarantine; return the clean table as stored.

    The raw schema is checked on read.  Both tables are overwritten whole, so a
    rerun after a stop leaves the same tables.
    """
    spark = t.spark
    judged = once(judge_sales(sales_survivors(t["fact_sales_monthly"]), t["dim_product"], t["dim_customer"]))
    write_sales_state(judged, clean_path, quarantine_path)
    return storage.read_table(spark, clean_path, CLEAN_SALES_SCHEMA)


def write_sales_state(judged: DataFrame, clean_path: str, quarantine_path: str) -> None:
    storage.write_table(clean_sales_rows(judged), clean_path, MONTH_PARTITIONS)
    quarantine = quarantined_sales_rows(judged).withColumn("fiscal_year", fiscal_year("date"))
    storage.write_table(quarantine, quarantine_path, MONTH_PARTITIONS)


def read_sales_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return storage.read_table(spark, path, SALES_QUARANTINE_SCHEMA)


# ---------------------------------------------------------------- forecasts


def judge_forecasts(t: Tables) -> DataFrame:
    raw = t["fact_forecast_monthly"]
    best = raw.groupBy(*SALES_KEYS).agg(F.max("forecast_quantity").alias("forecast_quantity"))
    rows = (best.join(known(t["dim_product"], "product_code", "_has_product"), "product_code", "left")
            .join(known(t["dim_customer"], "customer_code", "_has_customer"), "customer_code", "left"))
    q = F.col("forecast_quantity")
    reason = first_failure([
        (q.isNull(), "null_quantity"),
        (q < 0, "negative_quantity"),
        (F.col("_has_product").isNull(), "unknown_product"),
        (F.col("_has_customer").isNull(), "unknown_customer"),
    ])
    return rows.select(*SALES_KEYS, "forecast_quantity", reason.alias("reason"))


def clean_forecasts(t: Tables) -> DataFrame:
    """One valid forecast per (date, product_code, customer_code), the largest if several."""
    return _valid_forecasts(judge_forecasts(t))


def _valid_forecasts(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNull()).select(
        "date", fiscal_year("date").alias("fiscal_year"), "product_code", "customer_code", "forecast_quantity")


def load_forecast_monthly(t: Tables, clean_path: str, quarantine_path: str) -> DataFrame:
    judged = once(judge_forecasts(t))
    storage.write_table(_valid_forecasts(judged), clean_path, MONTH_PARTITIONS)
    storage.write_table(judged.where(F.col("reason").isNotNull())
                        .withColumn("fiscal_year", fiscal_year("date")), quarantine_path, MONTH_PARTITIONS)
    return storage.read_table(t.spark, clean_path, CLEAN_FORECAST_SCHEMA)


# ---------------------------------------------------------------- prices and rates


def _conflict(*cols: str) -> Column:
    """True when the key's rows hold different values, a null being one: then the smallest is not the greatest.

    Both are found in one shuffle; counting distinct values would take a second one.
    """
    return F.min(F.struct(*cols)) != F.max(F.struct(*cols))


def judge_prices(t: Tables) -> DataFrame:
    g = t["fact_gross_price"].groupBy("product_code", "fiscal_year").agg(
        _conflict("gross_price").alias("_conflict"), F.max("gross_price").alias("gross_price"))
    g = g.join(known(t["dim_product"], "product_code", "_has_product"), "product_code", "left")
    p = F.col("gross_price")
    reason = first_failure([
        (F.col("fiscal_year").isNull(), "null_fiscal_year"),
        (F.col("_conflict"), "conflicting_prices"),
        (p.isNull(), "null_price"),
        (p <= 0, "non_positive_price"),
        (F.col("_has_product").isNull(), "unknown_product"),
    ])
    return g.select("product_code", "fiscal_year", "gross_price", reason.alias("reason"))


def clean_prices(t: Tables) -> DataFrame:
    """One valid list price per (product_code, fiscal_year); missing years stay missing."""
    return judge_prices(t).where(F.col("reason").isNull()).select("product_code", "fiscal_year", "gross_price")


def judge_pre_deductions(t: Tables) -> DataFrame:
    g = t["fact_pre_invoice_deductions"].groupBy("customer_code", "fiscal_year").agg(
        _conflict("pre_invoice_discount_pct").alias("_conflict"),
        F.max("pre_invoice_discount_pct").alias("pre_invoice_discount_pct"))
    g = g.join(known(t["dim_customer"], "customer_code", "_has_customer"), "customer_code", "left")
    r = F.col("pre_invoice_discount_pct")
    reason = first_failure([
        (F.col("fiscal_year").isNull(), "null_fiscal_year"),
        (F.col("_conflict"), "conflicting_rates"),
        (r.isNull(), "null_rate"),
        ((r < 0) | (r > 1), "rate_out_of_range"),
        (F.col("_has_customer").isNull(), "unknown_customer"),
    ])
    return g.select("customer_code", "fiscal_year", "pre_invoice_discount_pct", reason.alias("reason"))


def clean_pre_deductions(t: Tables) -> DataFrame:
    """One valid pre-invoice discount rate (a fraction from 0 to 1) per customer and fiscal year."""
    return judge_pre_deductions(t).where(F.col("reason").isNull()).select(
        "customer_code", "fiscal_year", "pre_invoice_discount_pct")


def judge_post_deductions(t: Tables) -> DataFrame:
    keys = ["customer_code", "product_code", "date"]
    # Shuffled as they are, as hardly a key repeats, and by the keys in the order of the sales, so that the two join where they are.
    g = t["fact_post_invoice_deductions"].repartition(*SALES_KEYS).groupBy(*SALES_KEYS).agg(
        _conflict("discounts_pct", "other_deductions_pct").alias("_conflict"),
        F.max(F.struct("discounts_pct", "other_deductions_pct")).alias("_rates"))
    g = (g.join(known(t["dim_product"], "product_code", "_has_product"), "product_code", "left")
         .join(known(t["dim_customer"], "customer_code", "_has_customer"), "customer_code", "left"))
    d, o = F.col("_rates.discounts_pct"), F.col("_rates.other_deductions_pct")
    reason = first_failure([
        (F.col("_conflict"), "conflicting_rates"),
        (d.isNull() | o.isNull(), "null_rate"),
        ((d < 0) | (d > 1) | (o < 0) | (o > 1), "rate_out_of_range"),
        (F.col("_has_product").isNull(), "unknown_product"),
        (F.col("_has_customer").isNull(), "unknown_customer"),
    ])
    return g.select(*keys, d.alias("discounts_pct"), o.alias("other_deductions_pct"), reason.alias("reason"))


def clean_post_deductions(t: Tables) -> DataFrame:
    """One valid deduction rate pair per (customer, product, month); sums past 1 are kept."""
    return judge_post_deductions(t).where(F.col("reason").isNull()).select(
        "customer_code", "product_code", "date", "discounts_pct", "other_deductions_pct")


def _write_keyed(t: Tables, judged: DataFrame, keys: list[str], schema: str,
                 clean_path: str, quarantine_path: str) -> DataFrame:
    judged = once(judged)
    names = [f.split()[0] for f in schema.split(", ")]
    storage.write_table(judged.where(F.col("reason").isNull()).select(*names), clean_path)
    key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    storage.write_table(judged.where(F.col("reason").isNotNull()).select(key.alias("key"), "reason"),
                        quarantine_path)
    return storage.read_table(t.spark, clean_path, schema)


def load_gross_price(t: Tables, clean_path: str, quarantine_path: str) -> DataFrame:
    return _write_keyed(t, judge_prices(t), ["product_code", "fiscal_year"],
                        CLEAN_PRICE_SCHEMA, clean_path, quarantine_path)


def load_pre_invoice_deductions(t: Tables, clean_path: str, quarantine_path: str) -> DataFrame:
    return _write_keyed(t, judge_pre_deductions(t), ["customer_code", "fiscal_year"],
                        CLEAN_PRE_SCHEMA, clean_path, quarantine_path)


def load_post_invoice_deductions(t: Tables, clean_path: str, quarantine_path: str) -> DataFrame:
    return _write_keyed(t, judge_post_deductions(t), ["customer_code", "product_code", "date"],
                        CLEAN_POST_SCHEMA, clean_path, quarantine_path)


# ---------------------------------------------------------------- dimensions


def tidy_text(values: pd.Series) -> pd.Series:
    """NFC form, outer white space removed, inner runs of white space made one space."""
    def tidy(v):
        return " ".join(unicodedata.normalize("NFC", v).split())
    return values.map(tidy, na_action="ignore")


def tidy_text_column(c: Column | str) -> Column:
    """``tidy_text`` as an Arrow-batched column function (Spark has no Unicode normaliser).

    The function is built here so that it travels to the Python workers by
    value and needs no installed package there.
    """
    def tidy_batch(values: pd.Series) -> pd.Series:
        import unicodedata as ud
        return values.map(lambda v: " ".join(ud.normalize("NFC", v).split()), na_action="ignore")

    udf = F.pandas_udf(tidy_batch, "string")
    return udf(F.col(c) if isinstance(c, str) else c)


def one_row_per_code(dim: DataFrame, code: str, name: str) -> DataFrame:
    """One row per ``code``: exact repeats collapse, then the row with the smallest ``name`` wins."""
    others = [c for c in dim.columns if c not in (code, name)]
    best = dim.groupBy(code).agg(F.min(F.struct(name, *others)).alias("_best"))
    return best.select(code, *[F.col(f"_best.{c}").alias(c) for c in [name, *others]]).select(*dim.columns)


def conformed_customers(t: Tables) -> DataFrame:
    """One row per customer code with the name in one spelling apart from case."""
    one = one_row_per_code(t["dim_customer"], "customer_code", "customer")
    tidy = one.withColumn("customer", tidy_text_column("customer"))
    return tidy.select(
        "customer_code", "customer", F.lower("customer").alias("customer_norm"),
        "platform", "channel", "market", "sub_zone", "region")


def conformed_products(t: Tables) -> DataFrame:
    """One row per product code with trimmed, NFC product and variant names; long values kept whole."""
    one = one_row_per_code(t["dim_product"], "product_code", "product")
    return one.select(
        "product_code", "division", "segment", "category",
        tidy_text_column("product").alias("product"), tidy_text_column("variant").alias("variant"))


def conform_dim_customer(t: Tables, path: str) -> DataFrame:
    storage.write_table(conformed_customers(t), path)
    return storage.read_table(t.spark, path, CONFORMED_CUSTOMER_SCHEMA)


def conform_dim_product(t: Tables, path: str) -> DataFrame:
    storage.write_table(conformed_products(t), path)
    return storage.read_table(t.spark, path, CONFORMED_PRODUCT_SCHEMA)


# ---------------------------------------------------------------- source quality

QUALITY_TABLES = [
    "dim_customer", "dim_product", "fact_gross_price", "fact_pre_invoice_deductions",
    "fact_post_invoice_deductions", "fact_sales_monthly", "fact_forecast_monthly", "expenses", "student_marks",
]


def table_quality(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct rows, repeated rows and rows with a null, for one table, in one shuffle."""
    any_null = F.lit(False)
    for c in df.columns:
        any_null = any_null | F.col(c).isNull()
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_row_count"),
        F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        "distinct_row_count",
        (F.coalesce("row_count", F.lit(0)) - F.col("distinct_row_count")).cast("bigint").alias("repeated_rows"),
        "null_rows",
    )


def data_quality_summary(t: Tables) -> DataFrame:
    """One row per raw table: row count, distinct rows, repeated rows and rows with nulls."""
    out = None
    for name in QUALITY_TABLES:
        q = table_quality(t.raw(name), name)
        out = q if out is None else out.unionByName(q)
    return out


# ---------------------------------------------------------------- runners


def load_sales_monthly_at(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_dir(spark, "load_sales_monthly")
    return load_sales_monthly(Tables(spark, base_dir), f"{root}/clean", f"{root}/quarantine")


def sales_quarantine_at(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_dir(spark, "sales_quarantine")
    load_sales_monthly(Tables(spark, base_dir), f"{root}/clean", f"{root}/quarantine")
    return read_sales_quarantine(spark, f"{root}/quarantine")


def load_forecast_monthly_at(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_dir(spark, "load_forecast_monthly")
    return load_forecast_monthly(Tables(spark, base_dir), f"{root}/clean", f"{root}/quarantine")


def load_gross_price_at(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_dir(spark, "load_gross_price")
    return load_gross_price(Tables(spark, base_dir), f"{root}/clean", f"{root}/quarantine")


def load_pre_invoice_deductions_at(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_dir(spark, "load_pre_invoice_deductions")
    return load_pre_invoice_deductions(Tables(spark, base_dir), f"{root}/clean", f"{root}/quarantine")


def load_post_invoice_deductions_at(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_dir(spark, "load_post_invoice_deductions")
    return load_post_invoice_deductions(Tables(spark, base_dir), f"{root}/clean", f"{root}/quarantine")


def conform_dim_customer_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform_dim_customer(Tables(spark, base_dir), work_dir(spark, "conform_dim_customer"))


def conform_dim_product_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform_dim_product(Tables(spark, base_dir), work_dir(spark, "conform_dim_product"))


def data_quality_summary_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return data_quality_summary(Tables(spark, base_dir))


# Reference SQL (DuckDB) for the clean loads and the quality summary.  Arrival
# times are given as UTC wall time without a zone, as Spark returns timestamps to Python.
_SALES_SURVIVORS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, product_code, customer_code
                               ORDER BY loaded_at DESC, sold_quantity DESC NULLS LAST) AS _pick
  FROM fact_sales_monthly
), judged AS (
  SELECT r.date, r.product_code, r.customer_code, r.sold_quantity, r.loaded_at,
    CASE WHEN r.sold_quantity IS NULL THEN 'null_quantity'
         WHEN r.sold_quantity < 0 THEN 'negative_quantity'
         WHEN r.product_code NOT IN (SELECT product_code FROM dim_product WHERE product_code IS NOT NULL)
           THEN 'unknown_product'
         WHEN r.customer_code NOT IN (SELECT customer_code FROM dim_customer WHERE customer_code IS NOT NULL)
           THEN 'unknown_customer' END AS reason
  FROM ranked r WHERE _pick = 1
)
"""

LOAD_SALES_MONTHLY_SQL = _SALES_SURVIVORS_SQL + """
SELECT date, product_code, customer_code, sold_quantity, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year,
       timezone('UTC', loaded_at) AS loaded_at
FROM judged WHERE reason IS NULL
"""

SALES_QUARANTINE_SQL = _SALES_SURVIVORS_SQL + """
SELECT date, product_code, customer_code, sold_quantity, timezone('UTC', loaded_at) AS loaded_at, reason
FROM judged WHERE reason IS NOT NULL
"""

LOAD_FORECAST_MONTHLY_SQL = """
WITH best AS (
  SELECT date, product_code, customer_code, max(forecast_quantity) AS forecast_quantity
  FROM fact_forecast_monthly GROUP BY 1, 2, 3
)
SELECT date, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year, product_code, customer_code,
       forecast_quantity
FROM best
WHERE forecast_quantity >= 0
  AND product_code IN (SELECT product_code FROM dim_product)
  AND customer_code IN (SELECT customer_code FROM dim_customer)
"""

LOAD_GROSS_PRICE_SQL = """
SELECT product_code, fiscal_year, max(gross_price) AS gross_price
FROM fact_gross_price
WHERE fiscal_year IS NOT NULL AND product_code IN (SELECT product_code FROM dim_product)
GROUP BY product_code, fiscal_year
HAVING count(DISTINCT gross_price) + max(CASE WHEN gross_price IS NULL THEN 1 ELSE 0 END) = 1
   AND max(gross_price) > 0
"""

LOAD_PRE_INVOICE_DEDUCTIONS_SQL = """
SELECT customer_code, fiscal_year, max(pre_invoice_discount_pct) AS pre_invoice_discount_pct
FROM fact_pre_invoice_deductions
WHERE fiscal_year IS NOT NULL AND customer_code IN (SELECT customer_code FROM dim_customer)
GROUP BY customer_code, fiscal_year
HAVING count(DISTINCT pre_invoice_discount_pct)
       + max(CASE WHEN pre_invoice_discount_pct IS NULL THEN 1 ELSE 0 END) = 1
   AND max(pre_invoice_discount_pct) BETWEEN 0 AND 1
"""

LOAD_POST_INVOICE_DEDUCTIONS_SQL = """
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
"""

# Stored text made tidy: NFC form, outer white space removed, inner runs made one space.
_TIDY_SQL = "regexp_replace(regexp_replace(nfc_normalize({c}), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"

CONFORM_DIM_CUSTOMER_SQL = f"""
WITH one AS (
  SELECT * FROM dim_customer QUALIFY row_number() OVER (
    PARTITION BY customer_code ORDER BY customer NULLS FIRST, platform NULLS FIRST, channel NULLS FIRST,
    market NULLS FIRST, sub_zone NULLS FIRST, region NULLS FIRST) = 1
), tidy AS (
  SELECT customer_code, {_TIDY_SQL.format(c="customer")} AS customer, platform, channel, market, sub_zone, region
  FROM one
)
SELECT customer_code, customer, lower(customer) AS customer_norm, platform, channel, market, sub_zone, region
FROM tidy
"""

CONFORM_DIM_PRODUCT_SQL = f"""
WITH one AS (
  SELECT * FROM dim_product QUALIFY row_number() OVER (
    PARTITION BY product_code ORDER BY product NULLS FIRST, division NULLS FIRST, segment NULLS FIRST,
    category NULLS FIRST, variant NULLS FIRST) = 1
)
SELECT product_code, division, segment, category, {_TIDY_SQL.format(c="product")} AS product,
       {_TIDY_SQL.format(c="variant")} AS variant
FROM one
"""


def _quality_sql(name: str) -> str:
    cols = [part.strip().split()[0] for part in re.split(r",(?![^()]*\))", SCHEMAS[name])]
    any_null = " OR ".join(f"{c} IS NULL" for c in cols)
    return f"""SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS distinct_row_count,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE {any_null}) AS BIGINT) AS null_rows
FROM {name}"""


DATA_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(_quality_sql(name) for name in QUALITY_TABLES)

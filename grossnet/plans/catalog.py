"""Publish the stored tables and the reporting views under database-qualified names.

People who query in SQL get permanent objects of Spark's catalog: external tables over the stored
files, views over those tables, and the fiscal-year functions.  Nothing is copied, and a view reads its
tables anew in each query, so it shows their later changes.  Publishing again brings all definitions
up to date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.fiscal import sql_functions
from grossnet.session import work_dir
from grossnet.sources.tables import Tables

SALES_TABLES = ("dim_customer", "dim_product", "fact_gross_price", "fact_cost_of_goods", "fact_pre_invoice_deductions",
                "fact_post_invoice_deductions", "fact_sales_monthly", "fact_forecast_monthly")
OFFICE_TABLES = ("expenses", "student_marks")

# Each view by name, in an order in which it can be created; {db} is the database of the sales tables.
VIEWS = {
    "gross_sales": """
SELECT date, fiscal_year, customer_code, product_code, sold_quantity, gross_price AS gross_price_per_item,
       CAST(round(gross_price * sold_quantity, 2) AS DECIMAL(18,2)) AS gross_price_total
FROM {db}.fact_sales_monthly JOIN {db}.fact_gross_price USING (product_code, fiscal_year)""",
    "pre_invoice_sales": """
SELECT sale.date, fiscal_year, product_code, item.product, customer_code, item.variant, sale.sold_quantity,
       sale.gross_price_per_item, buyer.market, sale.gross_price_total AS gross_total_price, terms.pre_invoice_discount_pct
FROM {db}.gross_sales AS sale
JOIN {db}.fact_pre_invoice_deductions AS terms USING (customer_code, fiscal_year)
JOIN {db}.dim_customer AS buyer USING (customer_code)
JOIN {db}.dim_product AS item USING (product_code)""",
    "post_deduction_invoice": """
SELECT sale.*, CAST((1 - sale.pre_invoice_discount_pct) * sale.gross_total_price AS DECIMAL(30,6)) AS net_invoice_sales,
       CAST(cut.discounts_pct + cut.other_deductions_pct AS DECIMAL(7,4)) AS post_invoice_deductions
FROM {db}.pre_invoice_sales AS sale
JOIN {db}.fact_post_invoice_deductions AS cut ON cut.product_code = sale.product_code AND cut.date = sale.date""",
    "net_sales": """
SELECT *, CAST(round((1 - post_invoice_deductions) * CAST(net_invoice_sales AS DECIMAL(26,6)), 2) AS DECIMAL(18,2)) AS net_sales
FROM {db}.post_deduction_invoice""",
    "fact_act_est": """
SELECT date, fiscal_year, product_code, customer_code, sold_quantity, forecast_quantity
FROM {db}.fact_sales_monthly JOIN {db}.fact_forecast_monthly USING (date, fiscal_year, product_code, customer_code)""",
}


def _quoted(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def publish_table(t: Tables, name: str, database: str) -> None:
    """An external table ``database.name`` over the stored files of ``name``.

    A table of that name that Spark itself keeps the data of is left alone, with an error, as replacing it would delete them.
    """
    full = f"{database}.{name}"
    if t.spark.catalog.tableExists(full):
        if t.spark.catalog.getTable(full).tableType != "EXTERNAL":
            raise ValueError(f"{full} exists and is no external table")
        t.spark.sql(f"DROP TABLE {full}")  # the definition only; the files stay
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in t.raw(name).schema)
    t.spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet LOCATION '{_quoted(t.path(name))}'")


def publish_sales_catalog(t: Tables, database: str = "sales_reporting", office_database: str = "office_ledgers") -> DataFrame:
    """Register all tables, views and fiscal functions, and return one row per table and view.

    The rows hold database_name, object_name, kind ('table' or 'view') and row_count, counted by qualified name.  A stored
    table that lacks a declared column raises SchemaMismatch before anything is registered.
    """
    spark = t.spark
    for name in (*SALES_TABLES, *OFFICE_TABLES):
        t[name]
    for db in (database, office_database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{_quoted(work_dir(spark, db))}'")
    for db, names in ((database, SALES_TABLES), (office_database, OFFICE_TABLES)):
        for name in names:
            publish_table(t, name, db)
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query.format(db=database)}")
    sql_functions(spark, database)
    objects = [(database, n, "table") for n in SALES_TABLES] + [(office_database, n, "table") for n in OFFICE_TABLES] + [(database, n, "view") for n in VIEWS]
    counts = (spark.table(f"{db}.{name}").agg(F.count("*").alias("row_count")).select(
        F.lit(db).alias("database_name"), F.lit(name).alias("object_name"), F.lit(kind).alias("kind"), "row_count") for db, name, kind in objects)
    return reduce(DataFrame.union, counts)


def publish_sales_catalog_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_sales_catalog(Tables(spark, base_dir))


# Reference SQL (DuckDB): rows of each table, and of each view by its joins alone.
PUBLISH_SALES_CATALOG_SQL = "WITH kept AS (SELECT s.* FROM fact_sales_monthly s JOIN fact_gross_price USING (product_code, fiscal_year)), " + """
offered AS (SELECT k.* FROM kept k JOIN fact_pre_invoice_deductions USING (customer_code, fiscal_year)
            JOIN dim_customer USING (customer_code) JOIN dim_product USING (product_code)),
cut AS (SELECT count(*) AS n FROM offered o JOIN fact_post_invoice_deductions d ON d.product_code = o.product_code AND d.date = o.date)
""" + " UNION ALL ".join(
    [f"SELECT '{'office_ledgers' if n in OFFICE_TABLES else 'sales_reporting'}' AS database_name, '{n}' AS object_name, 'table' AS kind, count(*) AS row_count FROM {n}"
     for n in (*SALES_TABLES, *OFFICE_TABLES)]
    + ["SELECT 'sales_reporting', 'gross_sales', 'view', count(*) FROM kept", "SELECT 'sales_reporting', 'pre_invoice_sales', 'view', count(*) FROM offered",
       "SELECT 'sales_reporting', 'post_deduction_invoice', 'view', n FROM cut", "SELECT 'sales_reporting', 'net_sales', 'view', n FROM cut",
       "SELECT 'sales_reporting', 'fact_act_est', 'view', count(*) FROM fact_sales_monthly JOIN fact_forecast_monthly USING (date, fiscal_year, product_code, customer_code)"])

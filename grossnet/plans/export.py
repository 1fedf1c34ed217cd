"""Export one customer's priced monthly product sales as delimited text for spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions import money
from grossnet.functions.fiscal import in_fiscal_year
from grossnet.plans import build, cleaning
from grossnet.session import work_dir
from grossnet.sources.tables import Tables

DEFAULT_CUSTOMER = 70000001
DEFAULT_FY = 2021
EXPORT_SCHEMA = (
    "date date, product_code string, product string, variant string, sold_quantity bigint, "
    "gross_price_per_item decimal(12,4), gross_price_total decimal(18,2)"
)


def customer_product_sales(t: Tables, customer_code: int = DEFAULT_CUSTOMER, fy: int = DEFAULT_FY,
                           sales: DataFrame | None = None) -> DataFrame:
    """Clean sales of one customer in ``fy`` with product, variant, price and line total, in date order."""
    sales = cleaning.clean_sales(t) if sales is None else sales
    rows = sales.where((F.col("customer_code") == F.lit(customer_code)) & in_fiscal_year("date", fy))
    prices = cleaning.clean_prices(t).where(F.col("fiscal_year") == F.lit(fy))
    out = (rows.join(build.products(t).select("product_code", "product", "variant"), "product_code")
           .join(prices, ["product_code", "fiscal_year"]))
    return out.select(
        "date", "product_code", "product", "variant", "sold_quantity",
        F.col("gross_price").alias("gross_price_per_item"),
        money.line_total("gross_price", "sold_quantity").alias("gross_price_total"),
    ).orderBy("date", "product_code")


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` (already sorted) as CSV files with a header, file order following row order.

    Values keep their leading and trailing spaces, quotes are doubled as spreadsheets expect, and
    line breaks stay inside quoted values; empty text and null stay apart.
    """
    options = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "escape": '"', "multiLine": True}
    df.write.mode("overwrite").options(**options).csv(path)
    # an unquoted empty field is null; the mark keeps a quoted one from being taken for it
    return df.sparkSession.read.schema(EXPORT_SCHEMA).options(**options, nullValue="\u0000").csv(path).orderBy(
        "date", "product_code")


def customer_product_sales_export(t: Tables, path: str, customer_code: int = DEFAULT_CUSTOMER,
                                  fy: int = DEFAULT_FY) -> DataFrame:
    return export_csv(customer_product_sales(t, customer_code, fy), path)


def customer_product_sales_export_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_product_sales_export(Tables(spark, base_dir), work_dir(spark, "customer_product_sales_export"))


# Reference SQL (DuckDB) for the default customer and year, on the clean CTEs.
CUSTOMER_PRODUCT_SALES_EXPORT_SQL = build.CLEAN_CTES + """
SELECT s.date, s.product_code, p.product, p.variant, s.sold_quantity, g.gross_price AS gross_price_per_item,
       CAST(round(g.gross_price * s.sold_quantity, 2) AS DECIMAL(18,2)) AS gross_price_total
FROM clean_sales s JOIN product1 p ON p.product_code = s.product_code
JOIN clean_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
WHERE s.customer_code = 70000001 AND s.fiscal_year = 2021
ORDER BY s.date, s.product_code
"""

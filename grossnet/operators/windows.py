"""Shares, running totals and rankings.

The generic operators accept any DataFrame and keep all its columns; the
``*_at`` runners apply them to the expense and student tables.  Group keys are
compared exactly as stored, and a null key is one group.

Per-group totals are aggregated first (partial aggregation, so a hot group
costs one small row per task) and joined back, rather than computed with a
window that would put each group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grossnet.functions import money
from grossnet.functions import sql as S
from grossnet.operators.gross import gross_sales
from grossnet.operators.ranking import null_safe_join, numbered, rank_columns
from grossnet.sources.tables import Tables

DEFAULT_FY = 2021


def _splits(df: DataFrame, key: str) -> list[str]:
    """The other columns: they order the rows of a large group, so that the sort can split it between tasks."""
    return [c for c in df.columns if c != key]


def pct_of_total(df: DataFrame, value: str = "amount", order_by: str = "category") -> DataFrame:
    """Add ``pct``, each row's share of the grand total of ``value`` in percent.

    The grand total is a scalar subquery: one partially aggregated row per task.
    """
    total = df.select(F.sum(value)).scalar()
    return df.select("*", money.pct(F.col(value), total).alias("pct")).orderBy(
        F.col(order_by).asc_nulls_first(), *_splits(df, order_by))


def pct_of_group(df: DataFrame, value: str = "amount", by: str = "category") -> DataFrame:
    """Add ``pct``, each row's share of its ``by`` group's total of ``value``."""
    totals = df.groupBy(by).agg(F.sum(value).alias("_group_total"))
    out = null_safe_join(df, totals, [by])
    return out.select(*df.columns, money.pct(F.col(value), F.col("_group_total")).alias("pct")).orderBy(
        F.col(by).asc_nulls_first(), *_splits(df, by))


def running_total(df: DataFrame, value: str = "amount", by: str = "category", order: str = "date") -> DataFrame:
    """Add ``running_total``: the sum of ``value`` over the group's rows up to this row's ``order`` value.

    Rows sharing an ``order`` value share one total (a RANGE frame).  The window
    runs over per-(group, date) sums, whose size is bounded by the calendar.
    """
    value_type = df.schema[value].dataType
    daily = df.groupBy(by, order).agg(F.sum(value).alias("_day_total"))
    upto = Window.partitionBy(by).orderBy(F.col(order).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    daily = daily.withColumn("running_total", F.sum("_day_total").over(upto))
    if isinstance(value_type, T.DecimalType):
        daily = daily.withColumn(
            "running_total", F.col("running_total").cast(T.DecimalType(min(38, value_type.precision + 10),
                                                                        value_type.scale)))
    out = null_safe_join(df, daily.drop("_day_total"), [by, order])
    return out.select(*df.columns, "running_total").orderBy(
        F.col(by).asc_nulls_first(), F.col(order).asc_nulls_first())


def highest_values(df: DataFrame, value: str, by: str, n: int) -> DataFrame:
    """The ``n`` highest distinct values of each ``by`` group, with rnk and drnk of their rows in the whole group."""
    hist = df.groupBy(by, value).agg(F.count(F.lit(1)).alias("_count"))
    order = F.col(value).desc_nulls_last()
    hist = hist.withColumn("drnk", F.dense_rank().over(Window.partitionBy(by).orderBy(order)))
    hist = hist.where(F.col("drnk") <= n)
    ahead = Window.partitionBy(by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("rnk", (F.coalesce(F.sum("_count").over(ahead), F.lit(0)) + 1).cast("int"))
    return hist.select(by, value, "rnk", F.col("drnk").cast("int").alias("drnk"))


def top_n_per_group(df: DataFrame, value: str = "amount", by: str = "category", n: int = 2,
                    tiebreak: Sequence[str] = ("expense_id",)) -> DataFrame:
    """Rows holding the ``n`` highest distinct values of each group, with rn, rnk and drnk.

    Numbers are those over the whole group.  Only the per-group histogram of
    values is ranked, and Spark trims it to ``n`` values per task before the
    shuffle; survivors of a hot tie group are numbered in parallel.
    """
    kept = null_safe_join(df, highest_values(df, value, by, n), [by, value])
    kept = numbered(kept, [by, value], [F.col(c).asc_nulls_last() for c in tiebreak], "_tie")
    return kept.select(
        *df.columns, (F.col("rnk") - 1 + F.col("_tie")).cast("int").alias("rn"), "rnk", "drnk",
    ).orderBy(F.col(by).asc_nulls_first(), "rn")


def global_ranking(df: DataFrame, value: str = "marks", tiebreak: Sequence[str] = ("student_id",)) -> DataFrame:
    """Add rn, rnk and drnk over the whole table by ``value`` descending, nulls last."""
    ranked = rank_columns(df, [], value, tiebreak)
    return ranked.select(*df.columns, "rn", "rnk", "drnk").orderBy("rn")


def top_products_per_division(t: Tables, fy: int = DEFAULT_FY, n: int = 3) -> DataFrame:
    """Top ``n`` product names by quantity within each division in ``fy``, ranked with gaps."""
    sales = t["fact_sales_monthly"].where(F.col("fiscal_year") == F.lit(fy)).select("product_code", "sold_quantity")
    product = t["dim_product"].select("product_code", "division", "product")
    totals = sales.join(product, "product_code").groupBy("division", "product").agg(
        F.sum("sold_quantity").alias("Total_quantity"))
    w = Window.partitionBy("division").orderBy(F.col("Total_quantity").desc_nulls_last())
    return totals.withColumn("rnk", F.rank().over(w)).where(F.col("rnk") <= n).select(
        "division", "product", "Total_quantity", F.col("rnk").cast("int").alias("rnk"))


def top_markets_per_region(t: Tables, fy: int = DEFAULT_FY, n: int = 2) -> DataFrame:
    """Markets with the ``n`` highest gross sales in millions within each region in ``fy``."""
    rows = gross_sales(t).where(F.col("fiscal_year") == F.lit(fy)).select("customer_code", "gross_price_total")
    customer = t["dim_customer"].select("customer_code", "market", "region")
    totals = rows.join(customer, "customer_code").groupBy("market", "region").agg(
        money.in_millions(money.money_sum("gross_price_total")).alias("gross_sales_mln"))
    w = Window.partitionBy("region").orderBy(F.col("gross_sales_mln").desc_nulls_last())
    return totals.withColumn("drnk", F.dense_rank().over(w)).where(F.col("drnk") <= n).select(
        "market", "region", "gross_sales_mln", F.col("drnk").cast("int").alias("drnk"))


def pct_of_total_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return pct_of_total(Tables(spark, base_dir)["expenses"])


def pct_of_group_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return pct_of_group(Tables(spark, base_dir)["expenses"])


def running_total_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_total(Tables(spark, base_dir)["expenses"])


def top_n_per_group_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_n_per_group(Tables(spark, base_dir)["expenses"])


def global_ranking_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return global_ranking(Tables(spark, base_dir)["student_marks"])


def top_products_per_division_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_products_per_division(Tables(spark, base_dir))


def top_markets_per_region_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_markets_per_region(Tables(spark, base_dir))


# Reference SQL (DuckDB) with plain window functions, used to check the operators.
PCT_OF_TOTAL_SQL = f"""
SELECT *, {S.pct('amount', '(SELECT sum(amount) FROM expenses)')} AS pct
FROM expenses ORDER BY category NULLS FIRST
"""

PCT_OF_GROUP_SQL = f"""
SELECT *, {S.pct('amount', 'sum(amount) OVER (PARTITION BY category)')} AS pct
FROM expenses ORDER BY category NULLS FIRST
"""

RUNNING_TOTAL_SQL = """
SELECT *, CAST(sum(amount) OVER (PARTITION BY category ORDER BY date) AS DECIMAL(22,2)) AS running_total
FROM expenses ORDER BY category NULLS FIRST, date NULLS FIRST
"""

TOP_N_PER_GROUP_SQL = """
WITH ranked AS (
  SELECT *,
    CAST(row_number() OVER (PARTITION BY category ORDER BY amount DESC NULLS LAST, expense_id) AS INTEGER) AS rn,
    CAST(rank() OVER (PARTITION BY category ORDER BY amount DESC NULLS LAST) AS INTEGER) AS rnk,
    CAST(dense_rank() OVER (PARTITION BY category ORDER BY amount DESC NULLS LAST) AS INTEGER) AS drnk
  FROM expenses
)
SELECT * FROM ranked WHERE drnk <= 2
"""

GLOBAL_RANKING_SQL = """
SELECT *,
  CAST(row_number() OVER (ORDER BY marks DESC NULLS LAST, student_id) AS INTEGER) AS rn,
  CAST(rank() OVER (ORDER BY marks DESC NULLS LAST) AS INTEGER) AS rnk,
  CAST(dense_rank() OVER (ORDER BY marks DESC NULLS LAST) AS INTEGER) AS drnk
FROM student_marks ORDER BY rn
"""

TOP_PRODUCTS_PER_DIVISION_SQL = """
WITH totals AS (
  SELECT p.division, p.product, CAST(sum(s.sold_quantity) AS BIGINT) AS Total_quantity
  FROM fact_sales_monthly s JOIN dim_product p ON s.product_code = p.product_code
  WHERE s.fiscal_year = 2021
  GROUP BY p.division, p.product
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY division ORDER BY Total_quantity DESC NULLS LAST) AS INTEGER) AS rnk
  FROM totals
)
SELECT * FROM ranked WHERE rnk <= 3
"""

TOP_MARKETS_PER_REGION_SQL = f"""
WITH totals AS (
  SELECT c.market, c.region, {S.millions('sum(' + S.line_total('g.gross_price', 's.sold_quantity') + ')')}
         AS gross_sales_mln
  FROM fact_sales_monthly s
  JOIN fact_gross_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
  JOIN dim_customer c ON c.customer_code = s.customer_code
  WHERE s.fiscal_year = 2021
  GROUP BY c.market, c.region
), ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY region ORDER BY gross_sales_mln DESC NULLS LAST) AS INTEGER) AS drnk
  FROM totals
)
SELECT * FROM ranked WHERE drnk <= 2
"""

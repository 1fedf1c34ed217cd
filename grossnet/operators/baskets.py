"""Products that customers buy in the same month more often than chance."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.plans import build, cleaning
from grossnet.sources.tables import Tables

MIN_SUPPORT = Decimal("0.01")


def products_bought_together(t: Tables, min_support: Decimal = MIN_SUPPORT) -> DataFrame:
    """Pairs of products that at least ``min_support`` of all baskets hold together, with support and lift.

    A basket is what one customer bought in one month.  A pair can't be more frequent than its rarer product, so rare products
    are left out before pairs are made.  Pairs are made inside each basket and counted before the shuffle, which
    carries each pair once per task, however many baskets hold it.
    """
    bought = cleaning.clean_sales(t).where("sold_quantity > 0")
    items = cleaning.once(bought.select("customer_code", F.trunc("date", "month").alias("month"), "product_code").distinct())
    baskets = items.select("customer_code", "month").distinct().count()
    enough = F.lit(baskets * min_support)
    counts = items.groupBy("product_code").agg(F.count("*").alias("n")).where(F.col("n") >= enough)
    basket = items.join(counts.select("product_code"), "product_code").groupBy("customer_code", "month").agg(F.sort_array(F.collect_list("product_code")).alias("held"))
    first = basket.select("held", F.posexplode("held").alias("place", "product_a"))
    pairs = first.select("product_a", F.explode(F.expr("slice(held, place + 2, size(held))")).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_together"))
    a, b = counts.select(F.col("product_code").alias("product_a"), F.col("n").alias("n_a")), counts.select(F.col("product_code").alias("product_b"), F.col("n").alias("n_b"))
    together = F.col("baskets_together").cast("double")
    return pairs.join(a, "product_a").join(b, "product_b").where(F.col("baskets_together") >= enough).select(
        "product_a", "product_b", "baskets_together", (together / F.lit(baskets)).alias("support"),
        (together * F.lit(baskets) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def products_bought_together_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return products_bought_together(Tables(spark, base_dir))


# Reference SQL (DuckDB).
PRODUCTS_BOUGHT_TOGETHER_SQL = build.CLEAN_CTES + """, item AS (
  SELECT DISTINCT customer_code, date_trunc('month', date) AS month, product_code FROM clean_sales WHERE sold_quantity > 0
), total AS (SELECT count(*) AS baskets FROM (SELECT DISTINCT customer_code, month FROM item)),
one AS (SELECT product_code, count(*) AS n FROM item GROUP BY 1),
pair AS (
  SELECT x.product_code AS product_a, y.product_code AS product_b, count(*) AS baskets_together
  FROM item x JOIN item y ON x.customer_code = y.customer_code AND x.month = y.month AND x.product_code < y.product_code GROUP BY 1, 2
)
SELECT product_a, product_b, baskets_together, baskets_together::DOUBLE / baskets AS support,
       baskets_together::DOUBLE * baskets / (a.n::DOUBLE * b.n) AS lift
FROM pair, total, one a, one b WHERE a.product_code = product_a AND b.product_code = product_b AND baskets_together * 100 >= baskets
"""

"""Every version of each sale, and how far months moved after they were closed.

Sales arrive late and are sent again with corrected quantities.  The history table keeps each
version with the time it was current, so that a report can be computed as of any past time.
The restatement report compares each month at its close with the same month now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grossnet.functions import money
from grossnet.functions.fiscal import fiscal_year
from grossnet.plans import storage
from grossnet.plans.cleaning import SALES_KEYS, known
from grossnet.session import work_dir
from grossnet.sources.tables import Tables

HISTORY_SCHEMA = (
    "date date, product_code string, customer_code bigint, version int, sold_quantity bigint, fiscal_year int, "
    "valid_from timestamp, valid_to timestamp, is_valid boolean"
)


def _with_known_codes(rows: DataFrame, t: Tables) -> DataFrame:
    return rows.join(known(t["dim_product"], "product_code", "_has_product"), "product_code", "left").join(
        known(t["dim_customer"], "customer_code", "_has_customer"), "customer_code", "left")


def sales_history(t: Tables, raw_sales: DataFrame | None = None) -> DataFrame:
    """One row per sales key and arrival time, numbered from 1, with the time until the next version.

    Of rows that arrived together the greatest quantity counts.  Versions that would not pass the
    load's checks are kept with is_valid false.
    """
    raw = t["fact_sales_monthly"] if raw_sales is None else raw_sales
    versions = raw.groupBy(*SALES_KEYS, "loaded_at").agg(F.max("sold_quantity").alias("sold_quantity"))
    by_arrival = Window.partitionBy(*SALES_KEYS).orderBy("loaded_at")
    versions = versions.withColumns({"version": F.row_number().over(by_arrival), "valid_to": F.lead("loaded_at").over(by_arrival)})
    valid = F.coalesce(F.col("sold_quantity") >= 0, F.lit(False)) & F.col("_has_product").isNotNull() & F.col("_has_customer").isNotNull()
    return _with_known_codes(versions, t).select(
        *SALES_KEYS, "version", "sold_quantity", fiscal_year("date").alias("fiscal_year"), F.col("loaded_at").alias("valid_from"), "valid_to",
        valid.alias("is_valid"))


def build_sales_history(t: Tables, path: str) -> DataFrame:
    """Write the history of all sales by fiscal year."""
    storage.write_table(sales_history(t), path, ["fiscal_year"])
    return storage.read_table(t.spark, path, HISTORY_SCHEMA)


def extend_sales_history(t: Tables, path: str, batch: DataFrame, staging: str) -> DataFrame:
    """Take the raw sales of ``batch`` into the history at ``path``; the result equals a full build.

    Only the fiscal years in the batch are read and rewritten.  Their new content is staged first, so
    a rerun with the same ``staging`` folder after a stop finishes the job.
    """
    years = [r[0] for r in batch.select(fiscal_year("date")).distinct().collect()]  # bounded by the calendar
    stored = storage.read_table(t.spark, path, HISTORY_SCHEMA)
    if not storage.is_complete(t.spark, staging):
        before = stored.where(F.col("fiscal_year").isin(years)).select(*SALES_KEYS, "sold_quantity", F.col("valid_from").alias("loaded_at"))
        storage.write_table(sales_history(t, before.unionByName(batch.select(*before.columns))), staging)
    storage.replace_partitions(storage.read_table(t.spark, staging, HISTORY_SCHEMA), path, ["fiscal_year"])
    t.spark.catalog.refreshByPath(path)
    return storage.read_table(t.spark, path, HISTORY_SCHEMA)


def month_close(date: Column | str, grace_days: int) -> Column:
    """00:00 UTC on the day ``grace_days`` after the first day of the month that follows ``date``."""
    return F.timestamp_seconds(F.unix_date(F.date_add(F.trunc(F.add_months(date, 1), "month"), grace_days)).cast("long") * 86400)


def closed_month_restatements(t: Tables, grace_days: int = 10) -> DataFrame:
    """Per calendar month: quantity sold as known at its close and now, and the sales added, removed and restated since."""
    arrival = F.struct("loaded_at", "sold_quantity")
    latest = t["fact_sales_monthly"].groupBy(*SALES_KEYS).agg(
        F.max(F.when(F.col("loaded_at") < month_close("date", grace_days), arrival)).alias("closed"), F.max(arrival).alias("current"))
    known_sales = _with_known_codes(latest, t).where("_has_product and _has_customer")

    def valid(version: str) -> Column:
        quantity = F.col(f"{version}.sold_quantity")
        return F.when(quantity >= 0, quantity)

    rows = known_sales.select(F.trunc("date", "month").alias("month"), valid("closed").alias("closed"), valid("current").alias("current"))
    out = rows.where("closed is not null or current is not null").groupBy("month").agg(
        F.coalesce(F.sum("closed"), F.lit(0)).alias("closed_quantity"), F.coalesce(F.sum("current"), F.lit(0)).alias("current_quantity"),
        F.count_if(F.col("closed").isNull()).alias("added_sales"), F.count_if(F.col("current").isNull()).alias("removed_sales"),
        F.count_if(F.col("closed") != F.col("current")).alias("restated_sales"))
    return out.withColumn("change_pct", money.pct(F.col("current_quantity") - F.col("closed_quantity"), "closed_quantity"))


def build_sales_history_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_sales_history(Tables(spark, base_dir), work_dir(spark, "build_sales_history"))


def closed_month_restatements_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return closed_month_restatements(Tables(spark, base_dir))


# Reference SQL (DuckDB).
BUILD_SALES_HISTORY_SQL = """
SELECT date, product_code, customer_code, CAST(row_number() OVER w AS INTEGER) AS version, quantity AS sold_quantity,
       CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year, arrived AS valid_from, lead(arrived) OVER w AS valid_to,
       coalesce(quantity >= 0, false) AND EXISTS (FROM dim_product p WHERE p.product_code = v.product_code)
         AND EXISTS (FROM dim_customer c WHERE c.customer_code = v.customer_code) AS is_valid
FROM (SELECT date, product_code, customer_code, timezone('UTC', loaded_at) AS arrived, max(sold_quantity) AS quantity
      FROM fact_sales_monthly GROUP BY ALL) v
WINDOW w AS (PARTITION BY date, product_code, customer_code ORDER BY arrived)
"""
_SALES_AT = """
  SELECT * FROM (
    SELECT date, product_code, customer_code, sold_quantity FROM fact_sales_monthly WHERE {known}
    QUALIFY row_number() OVER (PARTITION BY date, product_code, customer_code ORDER BY loaded_at DESC, sold_quantity DESC NULLS LAST) = 1)
  WHERE sold_quantity >= 0 AND product_code IN (SELECT product_code FROM dim_product)
    AND customer_code IN (SELECT customer_code FROM dim_customer)
"""
CLOSED_MONTH_RESTATEMENTS_SQL = f"""
WITH closed AS ({_SALES_AT.format(known="timezone('UTC', loaded_at) < date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 10 DAY")}),
     now AS ({_SALES_AT.format(known="true")})
SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(coalesce(sum(c.sold_quantity), 0) AS BIGINT) AS closed_quantity,
       CAST(coalesce(sum(n.sold_quantity), 0) AS BIGINT) AS current_quantity,
       count(*) FILTER (c.sold_quantity IS NULL) AS added_sales, count(*) FILTER (n.sold_quantity IS NULL) AS removed_sales,
       count(*) FILTER (c.sold_quantity <> n.sold_quantity) AS restated_sales,
       CASE WHEN sum(c.sold_quantity) <> 0 THEN
         CAST(coalesce(sum(n.sold_quantity), 0) - sum(c.sold_quantity) AS DOUBLE) * 100.0 / CAST(sum(c.sold_quantity) AS DOUBLE) END AS change_pct
FROM closed c FULL JOIN now n USING (date, product_code, customer_code) GROUP BY 1
"""

"""How each market's yearly total moves, day by day, as sales arrive and are restated.

A stream reads the raw sales as they arrive.  Each batch is compared with what the store holds
for its own months: a key that gets a new surviving quantity changes its market's total by the
difference.  Only these changes are kept, by market, fiscal year and day of arrival, so no batch sums a year again, and
the history is their running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grossnet.functions.fiscal import fiscal_year
from grossnet.operators.badges import DEFAULT_THRESHOLD, badge
from grossnet.plans import build, storage
from grossnet.plans.cleaning import SALES_KEYS
from grossnet.plans.incremental import SalesStore, merge_sales_batch
from grossnet.session import work_dir
from grossnet.sources.tables import Tables
from grossnet.streaming.sales_stream import raw_sales_stream

CHANGE_SCHEMA = "market string, fiscal_year int, load_date date, quantity_change bigint, batch string"


def utc_day(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def total_changes(t: Tables, held: DataFrame, arrived: DataFrame) -> DataFrame:
    """Changes of the totals per market, fiscal year and day, when ``arrived`` raw sales meet the survivors ``held`` before."""
    version = F.struct("loaded_at", "sold_quantity")
    days = arrived.groupBy(*SALES_KEYS, utc_day(F.col("loaded_at")).alias("load_date")).agg(F.max(version).alias("version"))
    before = held.join(days.select(*SALES_KEYS).distinct(), SALES_KEYS, "left_semi").select(*SALES_KEYS, F.lit(None).cast("date"), version)
    in_turn = Window.partitionBy(*SALES_KEYS).orderBy(F.col("load_date").asc_nulls_first())
    survivor = F.max("version").over(in_turn.rowsBetween(Window.unboundedPreceding, 0))
    rows = days.union(before).withColumn("quantity", survivor["sold_quantity"])
    rows = rows.withColumn("quantity", F.when(F.col("quantity") >= 0, F.col("quantity")).otherwise(0))  # null and negative ones drop out
    rows = rows.withColumn("change", F.col("quantity") - F.lag("quantity", 1, 0).over(in_turn)).where("load_date is not null and change != 0")
    rows = rows.join(build.customers(t).select("customer_code", "market"), "customer_code").join(build.products(t).select("product_code"), "product_code")
    return rows.groupBy("market", fiscal_year("date").alias("fiscal_year"), "load_date").agg(F.sum("change").alias("quantity_change"))


def start_badge_history(t: Tables, stream: DataFrame, store: SalesStore, changes: str, checkpoint: str) -> StreamingQuery:
    """Record the changes of every batch in the table ``changes``, and merge the batch into ``store``.

    The changes are written and marked before the merge, and each batch has a partition of its own there, so a batch that is run again
    after a stop counts once.
    """
    def each_batch(batch: DataFrame, epoch: int) -> None:
        name = f"{epoch:010d}"
        marker = store.marker("badge_changes", name)
        if not storage.is_complete(t.spark, marker):
            rows = total_changes(t, store.survivors_in(batch), batch).withColumn("batch", F.lit(name))
            storage.replace_partitions(rows, changes, ["batch"], t.spark.createDataFrame([(name,)], "batch string"))
            storage.mark_done(t.spark, marker)
        merge_sales_batch(t, store, batch, name)

    return stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def badge_history(changes: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per market, fiscal year and day at whose end the total differs from the day before, with the new total and badge."""
    keys = ["market", "fiscal_year", "load_date"]
    days = changes.groupBy(*keys).agg(F.sum("quantity_change").alias("quantity_change")).where("quantity_change != 0")
    total = F.sum("quantity_change").over(Window.partitionBy("market", "fiscal_year").orderBy("load_date"))
    return days.withColumn("total_sold_quantity", total).withColumn("market_badge", badge(F.col("total_sold_quantity"), threshold))


def streaming_badge_history(t: Tables, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Read all that has arrived at ``source`` so far, from where the last call with ``root`` ended, and return the history."""
    store = SalesStore(t.spark, f"{root}/store")
    start_badge_history(t, raw_sales_stream(t.spark, source, files_per_batch), store, f"{root}/changes", f"{root}/checkpoint").awaitTermination()
    return badge_history(storage.read_table(t.spark, f"{root}/changes", CHANGE_SCHEMA))


def streaming_badge_history_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return streaming_badge_history(Tables(spark, base_dir), f"{base_dir}/fact_sales_monthly.parquet", work_dir(spark, "badge_history"))


# Reference SQL (DuckDB): the last version of each key and day, less the one before.
STREAMING_BADGE_HISTORY_SQL = """
WITH version AS (
  SELECT date, product_code, customer_code, CAST(timezone('UTC', loaded_at) AS DATE) AS load_date,
         CASE WHEN sold_quantity >= 0 THEN sold_quantity ELSE 0 END AS quantity,
         row_number() OVER (PARTITION BY date, product_code, customer_code, CAST(timezone('UTC', loaded_at) AS DATE)
                            ORDER BY loaded_at DESC, sold_quantity DESC NULLS LAST) AS pick
  FROM fact_sales_monthly
), moved AS (
  SELECT *, quantity - lag(quantity, 1, 0) OVER (PARTITION BY date, product_code, customer_code ORDER BY load_date) AS change
  FROM version WHERE pick = 1
), market1 AS (
  SELECT customer_code, market FROM dim_customer QUALIFY row_number() OVER (
    PARTITION BY customer_code ORDER BY customer NULLS FIRST, platform NULLS FIRST, channel NULLS FIRST, market NULLS FIRST) = 1
), day AS (
  SELECT market, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year, load_date, CAST(sum(change) AS BIGINT) AS quantity_change
  FROM moved JOIN market1 USING (customer_code) WHERE product_code IN (SELECT product_code FROM dim_product)
  GROUP BY ALL HAVING sum(change) <> 0
), total AS (
  SELECT *, CAST(sum(quantity_change) OVER (PARTITION BY market, fiscal_year ORDER BY load_date) AS BIGINT) AS total_sold_quantity FROM day
)
SELECT *, CASE WHEN total_sold_quantity > 5000000 THEN 'Gold' ELSE 'Silver' END AS market_badge FROM total
"""

"""Keep the clean sales table and reports on it current as raw sales rows stream in.

Raw sales rows are read with Structured Streaming from files as they land (any
source with the raw schema works).  Each micro-batch is merged into the
``SalesStore`` (latest arrival wins per key, invalid survivors quarantined),
then every registered refresher rewrites the partitions of its result table
that the batch touched: gross sales per customer and month, badges per market
and fiscal year, forecast error per customer and month.  Late rows simply
touch old months; nothing is ever finalised early.

Structured Streaming's checkpoint records which files each micro-batch read,
and replays an unfinished batch with the same id after a restart.  Every merge
and refresh step is keyed by stream name and batch id and is idempotent, so
each input row takes effect exactly once however often the job stops.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grossnet.functions import money
from grossnet.functions.fiscal import fiscal_year
from grossnet.operators.badges import DEFAULT_THRESHOLD
from grossnet.plans import build, cleaning, storage
from grossnet.plans.incremental import SalesStore, merge_sales_batch, one_of, refresh_partitions
from grossnet.session import work_dir
from grossnet.sources.tables import SCHEMAS, Tables, conform

MONTHLY_GROSS_SCHEMA = "customer_code bigint, date date, sold_quantity bigint, gross_sales decimal(28,2)"
BADGE_SCHEMA = build.BADGE_TABLE_SCHEMA
FORECAST_ERROR_SCHEMA = (
    "customer_code bigint, date date, fiscal_year int, net_err bigint, abs_err bigint, abs_err_pct double"
)

#: Bytes of files that one batch of a stream takes at most; a larger file is a batch of its own.
BATCH_SIZE = 4 << 30


@dataclass
class Refresher:
    """A result table kept current: rows for the touched partitions, computed from clean sales."""

    name: str
    path: str
    schema: str
    partition_by: list[str]
    compute: Callable[[DataFrame, DataFrame], DataFrame]

    def refresh(self, store: SalesStore, touched: DataFrame, batch_id: str) -> None:
        keys = touched.select(*self.partition_by).distinct()
        sales = store.clean().where(one_of(keys, self.partition_by[0]))
        refresh_partitions(store, self.name, batch_id, self.compute(sales, keys), self.path,
                           self.partition_by, keys, self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        return storage.read_table(spark, self.path, self.schema)


def monthly_gross_refresher(t: Tables, path: str) -> Refresher:
    """Gross sales and quantity per customer and month, priced with clean list prices."""
    prices = cleaning.clean_prices(t)

    def compute(sales: DataFrame, _: DataFrame) -> DataFrame:
        rows = sales.join(prices, ["product_code", "fiscal_year"])
        return rows.groupBy("customer_code", "date").agg(
            F.sum("sold_quantity").cast("bigint").alias("sold_quantity"),
            money.money_sum(money.line_total("gross_price", "sold_quantity")).alias("gross_sales"))

    return Refresher("monthly_gross_sales", path, MONTHLY_GROSS_SCHEMA, ["date"], compute)


def badge_refresher(t: Tables, path: str, threshold: int = DEFAULT_THRESHOLD) -> Refresher:
    """Gold or Silver per market and fiscal year from clean quantities."""
    customers = build.customers(t)

    def compute(sales: DataFrame, _: DataFrame) -> DataFrame:
        return build.badge_refresh(sales, customers, threshold)

    return Refresher("market_badges", path, BADGE_SCHEMA, ["fiscal_year"], compute)


def forecast_error_refresher(t: Tables, path: str, forecasts: DataFrame) -> Refresher:
    """Forecast error per customer and month against the stored clean forecasts."""
    def compute(sales: DataFrame, _: DataFrame) -> DataFrame:
        keys = ["date", "product_code", "customer_code"]
        rows = sales.select(*keys, "sold_quantity").join(forecasts.select(*keys, "forecast_quantity"), keys)
        diff = F.col("forecast_quantity") - F.col("sold_quantity")
        g = rows.groupBy("customer_code", "date").agg(
            F.sum(diff).alias("net_err"), F.sum(F.abs(diff)).alias("abs_err"),
            F.sum("forecast_quantity").alias("_forecast"))
        return g.select("customer_code", "date", fiscal_year("date").alias("fiscal_year"), "net_err", "abs_err",
                        money.pct("abs_err", "_forecast").alias("abs_err_pct"))

    return Refresher("forecast_error", path, FORECAST_ERROR_SCHEMA, ["date"], compute)


def raw_sales_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw sales rows as a stream from Parquet files landing in ``source``.

    ``source`` is a folder of arriving files, or a single ``.parquet`` file
    (streamed as one batch).  Rows are checked against the raw schema.
    A batch takes the files that wait, up to BATCH_SIZE of them or, if given, ``files_per_batch``: each
    batch rewrites the months it touches, so a backlog read file by file would rewrite them once per file.
    """
    most = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_SIZE)
    reader = spark.readStream.schema(SCHEMAS["fact_sales_monthly"]).option(*most)
    if os.path.isfile(source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return conform(reader.parquet(source), "fact_sales_monthly")


def start_sales_stream(t: Tables, stream: DataFrame, store: SalesStore, checkpoint: str, name: str,
                       refreshers: list[Refresher], available_now: bool = True) -> StreamingQuery:
    """Start merging ``stream`` into ``store`` and refreshing ``refreshers`` after each micro-batch."""
    def each_batch(batch: DataFrame, epoch: int) -> None:
        batch_id = f"{name}-{epoch:09d}"
        touched = merge_sales_batch(t, store, batch, batch_id)
        for r in refreshers:
            r.refresh(store, touched, batch_id)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName(name).start()


def run_to_end(t: Tables, source: str, root: str, name: str,
               refresher_factory: Callable[[Tables, str], list[Refresher]] | None = None,
               files_per_batch: int | None = None) -> tuple[SalesStore, list[Refresher]]:
    """Process every file available in ``source`` and stop; resumes from ``root``'s checkpoint."""
    spark = t.spark
    store = SalesStore(spark, os.path.join(root, "store"))
    refreshers = refresher_factory(t, root) if refresher_factory else []
    q = start_sales_stream(t, raw_sales_stream(spark, source, files_per_batch), store,
                           os.path.join(root, "checkpoint"), name, refreshers)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return store, refreshers


def _source(base_dir: str) -> str:
    return os.path.join(base_dir, "fact_sales_monthly.parquet")


def streaming_sales_ingest_at(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    store, _ = run_to_end(t, _source(base_dir), work_dir(spark, "streaming_sales_ingest"), "sales_ingest")
    return store.clean()


def streaming_monthly_gross_sales_at(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    _, refreshers = run_to_end(t, _source(base_dir), work_dir(spark, "streaming_monthly_gross_sales"),
                               "monthly_gross", lambda t, root: [monthly_gross_refresher(t, f"{root}/result")])
    return refreshers[0].read(spark)


def streaming_market_badges_at(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    _, refreshers = run_to_end(t, _source(base_dir), work_dir(spark, "streaming_market_badges"),
                               "market_badges", lambda t, root: [badge_refresher(t, f"{root}/result")])
    return refreshers[0].read(spark)


def streaming_forecast_error_at(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    root = work_dir(spark, "streaming_forecast_error")
    forecasts = cleaning.load_forecast_monthly(t, f"{root}/forecasts", f"{root}/forecast_quarantine")
    _, refreshers = run_to_end(t, _source(base_dir), root, "forecast_error",
                               lambda t, r: [forecast_error_refresher(t, f"{r}/result", forecasts)])
    return refreshers[0].read(spark)


# Reference SQL (DuckDB) for the final state after the whole table streamed in.
STREAMING_MONTHLY_GROSS_SALES_SQL = build.CLEAN_CTES + """
SELECT s.customer_code, s.date, CAST(sum(s.sold_quantity) AS BIGINT) AS sold_quantity,
       CAST(sum(CAST(round(g.gross_price * s.sold_quantity, 2) AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS gross_sales
FROM clean_sales s JOIN clean_price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
GROUP BY s.customer_code, s.date
"""

STREAMING_FORECAST_ERROR_SQL = build.CLEAN_CTES + """
SELECT customer_code, date, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year,
       CAST(sum(forecast_quantity - sold_quantity) AS BIGINT) AS net_err,
       CAST(sum(abs(forecast_quantity - sold_quantity)) AS BIGINT) AS abs_err,
       CASE WHEN sum(forecast_quantity) <> 0 THEN CAST(sum(abs(forecast_quantity - sold_quantity)) AS DOUBLE)
            * 100.0 / CAST(sum(forecast_quantity) AS DOUBLE) END AS abs_err_pct
FROM act_est GROUP BY customer_code, date
"""

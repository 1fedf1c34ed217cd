"""Learn monthly demand per product and customer from sales history and forecast ahead.

The model forecasts each (product, customer) pair that bought in the last
twelve months as a weighted blend of four signals, times a scale:

    seasonal  quantity in the same month a year earlier
    mean12    average monthly quantity over the last twelve months
    mean3     average monthly quantity over the last three months
    level     average monthly quantity since the pair's first sale

The weights and scale are learned by a backtest: the same signals are built as
of ``horizon`` months before the cutoff, and every candidate is scored on the
months up to the cutoff.  The best has the lowest absolute error among those
whose total forecast is within TOTAL_WITHIN of the total sold, so that neither
inflated nor near-zero forecasts win.  Only sales dated before the cutoff are
read.  Signals are conditional sums in one aggregation per pair, and the
backtest scores all candidates in one more, so the job's shuffles do not grow
with the data; only the score rows (two numbers per candidate) reach the Spark
driver.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.fiscal import fiscal_year
from grossnet.plans import cleaning, storage
from grossnet.session import ensure_checkpoint_dir, work_dir
from grossnet.sources.tables import Tables

DEFAULT_CUTOFF = dt.date(2021, 9, 1)
DEFAULT_HORIZON = 3
PAIR = ["product_code", "customer_code"]
SIGNALS = ["seasonal", "mean12", "mean3", "level"]
FORECAST_TABLE_SCHEMA = (
    "date date, fiscal_year int, product_code string, customer_code bigint, forecast_quantity bigint"
)
# Candidate blends: weights of (seasonal, mean12, mean3, level) in quarters summing to 1, and scales.
WEIGHTS = [tuple(x / 4 for x in w) for w in itertools.product(range(5), repeat=4) if sum(w) == 4]
SCALES = [0.7, 0.8, 0.9, 1.0, 1.1]
TOTAL_WITHIN = 0.15


def _month(day: dt.date, months: int) -> dt.date:
    m = day.month - 1 + months
    return dt.date(day.year + m // 12, m % 12 + 1, 1)


def signals(sales: DataFrame, origin: dt.date, horizon: int) -> DataFrame:
    """Per pair that bought in the 12 months before ``origin``: seasonal values for each
    forecast month, mean12, mean3 and level, from sales dated before ``origin`` only."""
    window = sales.where(F.col("date") < F.lit(origin))
    q = F.coalesce(F.col("sold_quantity"), F.lit(0))

    def in_months(lo: dt.date, hi: dt.date) -> Column:
        return F.sum(F.when((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi)), q).otherwise(0))

    aggs = [in_months(_month(origin, -12), origin).alias("_sum12"),
            in_months(_month(origin, -3), origin).alias("_sum3")]
    aggs += [in_months(_month(origin, i - 12), _month(origin, i - 11)).alias(f"_season{i}") for i in range(horizon)]
    months_sold = F.months_between(F.lit(origin), F.min("date"))
    aggs += [F.max("date").alias("_last"), (F.sum(q) / F.greatest(months_sold, F.lit(1.0))).alias("level")]
    per_pair = window.groupBy(*PAIR).agg(*aggs).where(F.col("_last") >= F.lit(_month(origin, -12)))
    months = F.array(*[
        F.struct(F.lit(_month(origin, i)).alias("date"), F.col(f"_season{i}").cast("double").alias("seasonal"))
        for i in range(horizon)])
    return per_pair.select(
        *PAIR, (F.col("_sum12") / 12.0).alias("mean12"), (F.col("_sum3") / 3.0).alias("mean3"), "level",
        F.explode(months).alias("_m"),
    ).select(*PAIR, "_m.date", "_m.seasonal", "mean12", "mean3", "level")


def _predict(weights: Sequence[float | Column], scale: float | Column) -> Column:
    blend = sum((F.col(c) * w for c, w in zip(SIGNALS, weights)), F.lit(0.0))
    return F.round(F.greatest(blend * scale, F.lit(0.0))).cast("bigint")


def choose_blend(sales: DataFrame, cutoff: dt.date, horizon: int) -> tuple[tuple[float, ...], float]:
    """Pick weights and scale by the error on the ``horizon`` months before ``cutoff``."""
    origin = _month(cutoff, -horizon)
    sig = signals(sales, origin, horizon)
    actual = sales.where((F.col("date") >= F.lit(origin)) & (F.col("date") < F.lit(cutoff))).select(
        *PAIR, "date", F.col("sold_quantity").alias("_actual"))
    rows = sig.join(actual, [*PAIR, "date"], "left").withColumn("_actual", F.coalesce("_actual", F.lit(0)))
    candidates = list(itertools.product(WEIGHTS, SCALES))
    tried = rows.select("_actual", *SIGNALS, F.posexplode(F.lit([[*w, s] for w, s in candidates])).alias("i", "_c"))
    forecast = _predict([F.col("_c")[k] for k in range(len(SIGNALS))], F.col("_c")[len(SIGNALS)])
    scores = tried.select("i", "_actual", forecast.alias("f")).groupBy("i").agg(
        F.sum(F.abs(F.col("f") - F.col("_actual"))).alias("error"), F.sum("f").alias("forecast"), F.sum("_actual").alias("actual")).collect()

    def score(row: Row) -> tuple[float, float]:
        off = abs(row["forecast"] - row["actual"]) / max(row["actual"], 1)
        return max(off, TOTAL_WITHIN), row["error"]

    return candidates[min(scores, key=score)["i"]] if scores else (WEIGHTS[-1], 1.0)


def forecast_demand(sales: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF,
                    horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Forecast quantities for the ``horizon`` months from ``cutoff``, trained on earlier sales only."""
    history = sales.where(F.col("date") < F.lit(cutoff))
    weights, scale = choose_blend(history, cutoff, horizon)
    sig = signals(history, cutoff, horizon)
    return sig.select("date", *PAIR, _predict(weights, scale).alias("forecast_quantity"))


def demand_forecast_model(t: Tables, path: str, cutoff: dt.date = DEFAULT_CUTOFF,
                          horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Train on clean sales before ``cutoff`` and write forecasts in the forecast table's schema."""
    ensure_checkpoint_dir(t.spark)
    sales = cleaning.clean_sales(t).where(F.col("date") < F.lit(cutoff)).select("date", *PAIR, "sold_quantity").checkpoint()
    fc = forecast_demand(sales, cutoff, horizon)
    storage.write_table(fc.select("date", fiscal_year("date").alias("fiscal_year"), *PAIR, "forecast_quantity"),
                        path, ["fiscal_year"])
    return storage.read_table(t.spark, path, FORECAST_TABLE_SCHEMA)


def demand_forecast_model_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand_forecast_model(Tables(spark, base_dir), work_dir(spark, "demand_forecast_model"))

"""Forecast monthly demand per product, division and company so that the levels add up.

Each level gives what it knows best.  A product's own months say how much of it is sold, but are too few and too noisy
to show growth or seasons; those come from the company's series.  Both are taken by half, as a single year's change is
partly chance.  Products are forecast in whole units, and the divisions and the company are their sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.fiscal import fiscal_year
from grossnet.plans import cleaning, storage
from grossnet.session import work_dir
from grossnet.sources.tables import Tables

CUTOFF, HORIZON = dt.date(2021, 9, 1), 12
#: Growth from one year to the next that is believed at most; its inverse bounds a decline.
GROWTH = 1.25
COHERENT_SCHEMA = "date date, fiscal_year int, level string, member string, forecast_quantity bigint"


def month_after(month: dt.date, n: int) -> dt.date:
    years, m = divmod(month.month - 1 + n, 12)
    return dt.date(month.year + years, m + 1, 1)


def company_factors(sold: dict[dt.date, int], cutoff: dt.date, horizon: int) -> list[float]:
    """How many times its average month of the last year each month from ``cutoff`` brings, from the company's quantity by month."""
    year, before = ([sold.get(month_after(cutoff, i - back), 0) for i in range(12)] for back in (12, 24))
    mean = sum(year) / 12
    if mean <= 0:
        return [1.0] * horizon
    growth = min(max(sum(year) / sum(before), 1 / GROWTH), GROWTH) if min(before) > 0 else 1.0
    return [(1 + growth) / 2 * (1 + year[i] / mean) / 2 for i in range(horizon)]


def coherent_forecast(sales: DataFrame, products: DataFrame, cutoff: dt.date = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Forecasts of the ``horizon`` months from ``cutoff``: date, fiscal_year, level, member, forecast_quantity.

    ``sales`` are clean; only those dated before ``cutoff``, the first day of a month, are read.  ``products`` has one row
    per product_code.  A product younger than a year is judged by the months since its first sale.
    """
    if cutoff.day != 1 or not 1 <= horizon <= 12:
        raise ValueError("cutoff must be the first day of a month and horizon 1 to 12 months")
    month = F.trunc("date", "month")
    monthly = cleaning.once(sales.where(F.col("date") < F.lit(cutoff)).groupBy("product_code", month.alias("month")).agg(F.sum("sold_quantity").alias("quantity")))
    recent = monthly.where(F.col("month") >= F.lit(month_after(cutoff, -24))).groupBy("month").agg(F.sum("quantity").alias("quantity"))
    factors = company_factors({r.month: int(r.quantity or 0) for r in recent.collect()}, cutoff, horizon)  # at most 24 rows

    last_year = F.sum(F.when(F.col("month") >= F.lit(month_after(cutoff, -12)), F.col("quantity")))
    age = F.least(F.months_between(F.lit(cutoff), F.min("month")), F.lit(12.0))
    level = monthly.groupBy("product_code").agg((F.coalesce(last_year, F.lit(0)) / age).alias("level"))
    months = F.array(*[F.struct(F.lit(month_after(cutoff, i)).alias("date"), F.lit(f).alias("factor")) for i, f in enumerate(factors)])
    forecast = level.join(products.select("product_code", "division"), "product_code").select("product_code", "division", "level", F.explode(months).alias("m")).select(
        "m.date", "product_code", "division", F.greatest(F.round(F.col("level") * F.col("m.factor")), F.lit(0)).cast("bigint").alias("quantity"))

    members = {"product": F.col("product_code"), "division": F.col("division"), "company": F.lit("all")}
    levels = F.explode(F.array(*[F.struct(F.lit(name).alias("level"), member.alias("member")) for name, member in members.items()]))
    return forecast.select("date", "quantity", levels.alias("l")).groupBy("date", "l.level", "l.member").agg(F.sum("quantity").alias("forecast_quantity")).select(
        "date", fiscal_year("date").alias("fiscal_year"), "level", "member", "forecast_quantity")


def coherent_demand_forecast(t: Tables, path: str, cutoff: dt.date = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Write the forecasts of all levels, trained on clean sales, to one table and return it."""
    products = cleaning.one_row_per_code(t["dim_product"], "product_code", "product")
    storage.write_table(coherent_forecast(cleaning.clean_sales(t), products, cutoff, horizon), path, ["level"])
    return storage.read_table(t.spark, path, COHERENT_SCHEMA)


def coherent_demand_forecast_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return coherent_demand_forecast(Tables(spark, base_dir), work_dir(spark, "coherent_demand_forecast"))

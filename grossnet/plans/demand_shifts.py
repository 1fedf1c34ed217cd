"""The months in which a product's demand moved to a new level, apart from season and company growth.

A product's monthly quantity is set against that of all products, in logarithms, which takes out what moves
the whole company.  The series is then cut into runs around their own means, where the best cuts are those
that lower the squared deviations by more than a penalty each.  The best set of all possible ones is found by dynamic programming.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.plans import cleaning
from grossnet.sources.tables import Tables

SHIFTS_SCHEMA = "product_code string, start_month date, end_month date, mean_quantity double, level_change double"


def best_cuts(y: np.ndarray, penalty: float, least: int) -> tuple[int, ...]:
    """The places before which ``y`` is cut into runs of ``least`` or more values, so that squared deviations from
    the run means plus ``penalty`` per cut are smallest.  Ties go to fewer cuts, then to earlier ones."""
    n = len(y)
    if n < 2 * least:
        return ()
    y = y - y.mean()
    sums, squares = np.concatenate(([0], np.cumsum(y))), np.concatenate(([0], np.cumsum(y * y)))
    tie = 1e-12 * (1 + squares[-1])  # sums of doubles differ by less for equal costs
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    for end in range(least, n + 1):
        start = np.array([0, *range(least, end - least + 1)])
        total = np.where(start > 0, cost[start] + penalty, 0) + squares[end] - squares[start] - (sums[end] - sums[start])**2 / (end - start)
        close = start[total <= total.min() + tie]
        cost[end], cuts[end] = total.min(), min((cuts[s] + ((int(s),) if s else ()) for s in close), key=lambda c: (len(c), c))
    return cuts[n]


def product_demand_shifts(t: Tables, least: int = 6, strength: float = 3.0) -> DataFrame:
    """One row for each run of months of each product: product_code, start_month, end_month, mean_quantity and level_change.

    level_change is how many times the product's share of all demand is that of the run before, null for the first run.  Runs
    have ``least`` months or more, and a cut costs ``strength`` times ln(months) times half the mean squared change
    from month to month.  Months without sales count 0; products that sold nothing at all are left out.
    """
    sales = cleaning.clean_sales(t).groupBy("product_code", F.trunc("date", "month").alias("month")).agg(F.sum("sold_quantity").alias("quantity"))
    sales = cleaning.once(sales)
    company = {r.month: int(r.quantity) for r in sales.groupBy("month").agg(F.sum("quantity").alias("quantity")).collect()}  # one row per calendar month
    if not company:
        return t.spark.createDataFrame([], SHIFTS_SCHEMA)
    first, last = min(company), max(company)
    months = [dt.date(m // 12, m % 12 + 1, 1) for m in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]
    everyone = np.log1p([company.get(m, 0) for m in months])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for code, sold in zip(batch.column("product_code").to_pylist(), batch.column("sold").to_pylist()):
                by_month = {s["month"]: s["quantity"] for s in sold}
                quantity = np.array([by_month.get(m, 0) for m in months], float)
                y = np.log1p(quantity) - everyone
                penalty = strength * np.log(len(y)) * (np.diff(y)**2).mean() / 2 if len(y) > 1 else 0
                edges, level = [0, *best_cuts(y, penalty, least), len(y)], None
                for a, b in zip(edges, edges[1:]):
                    mean = y[a:b].mean()
                    rows.append((code, months[a], months[b - 1], quantity[a:b].mean(), None if level is None else float(np.exp(mean - level))))
                    level = mean
            types = (pa.string(), pa.date32(), pa.date32(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], x) for i, x in enumerate(types)], [c.split()[0] for c in SHIFTS_SCHEMA.split(", ")])

    series = sales.groupBy("product_code").agg(F.collect_list(F.struct("month", "quantity")).alias("sold"), F.sum("quantity").alias("total")).where("total > 0")
    return series.select("product_code", "sold").mapInArrow(run, SHIFTS_SCHEMA)


def product_demand_shifts_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_demand_shifts(Tables(spark, base_dir))

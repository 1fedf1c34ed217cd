"""Demand shifts against all possible cuts, and on planted and steady series."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np

from grossnet.plans.demand_shifts import best_cuts, product_demand_shifts
from grossnet.sources.tables import Tables


def test_cuts_are_the_best_of_all_possible_ones():
    draw = np.random.default_rng(2)
    for trial in range(60):
        n, least, penalty = int(draw.integers(1, 12)), int(draw.integers(1, 4)), float(draw.choice([0.0, 0.5, 2.0, 9.0]))
        y = draw.integers(0, 4, n).astype(float)
        costs = {}
        for k in range(n):
            for cuts in combinations(range(1, n), k):
                edges = [0, *cuts, n]
                if k == 0 or n >= 2 * least and min(np.diff(edges)) >= least:
                    costs[cuts] = sum(((y[a:b] - y[a:b].mean())**2).sum() for a, b in zip(edges, edges[1:])) + penalty * k
        best = min(costs.values())
        assert best_cuts(y, penalty, least) == min((c for c, v in costs.items() if v <= best + 1e-9), key=lambda c: (len(c), c))


def test_planted_shifts_are_found_and_steady_products_are_not(spark, scratch):
    months = [dt.date(2017 + m // 12, m % 12 + 1, 1) for m in range(36)]
    rows = []
    for i, m in enumerate(months):
        season = 2 if m.month in (11, 12) else 1
        for p in range(150):  # made-up products: p0 trebles in month 20, p1 is sold in the first half only
            level = 3000 if p == 0 and i >= 20 else 1000
            if p != 1 or i < 18:
                rows.append((m, f"p{p}", 1, int(level * season * (1.02 if (i + p) % 2 else 0.98)), None, dt.datetime(2020, 1, 1)))
    spark.createDataFrame(rows, "date date, product_code string, customer_code long, sold_quantity long, fiscal_year int, loaded_at timestamp").createOrReplaceTempView("made_up_sales")
    t = Tables(spark, scratch).replace(
        fact_sales_monthly=spark.table("made_up_sales"), dim_customer=spark.createDataFrame([(1,)], "customer_code long"),
        dim_product=spark.createDataFrame([(f"p{p}",) for p in range(150)], "product_code string"))
    found = {}
    for r in product_demand_shifts(t).orderBy("product_code", "start_month").collect():
        found.setdefault(r.product_code, []).append(r)
    assert {p: [r.start_month for r in runs[1:]] for p, runs in found.items()} == {f"p{p}": [months[20]] if p == 0 else [months[18]] if p == 1 else [] for p in range(150)}
    assert 2.4 < found["p0"][1].level_change < 3.1 and found["p0"][0].level_change is None and found["p1"][1].mean_quantity == 0
    assert product_demand_shifts(t.replace(fact_sales_monthly=spark.table("made_up_sales").where("false"))).count() == 0

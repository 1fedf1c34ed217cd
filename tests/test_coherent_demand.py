"""Forecasts that add up over products, divisions and the company, and beat last year's months."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from grossnet.plans import cleaning
from grossnet.plans.coherent_demand import coherent_demand_forecast, coherent_forecast, month_after
from grossnet.sources.tables import Tables

CUTOFF = dt.date(2021, 9, 1)


def test_levels_add_up_and_beat_last_year(spark, mid_dir, scratch):
    t = Tables(spark, mid_dir)
    forecast = {(r.level, r.member, r.date): r.forecast_quantity for r in coherent_demand_forecast(t, f"{scratch}/coherent").collect()}
    division = {r.product_code: r.division for r in t["dim_product"].collect()}
    sums = defaultdict(int)
    for (level, member, date), n in forecast.items():
        assert n >= 0
        if level == "product":
            sums["division", division[member], date] += n
            sums["company", "all", date] += n
    assert sums == {k: n for k, n in forecast.items() if k[0] != "product"}

    sold = defaultdict(int)
    for r in cleaning.clean_sales(t).groupBy("product_code", "date").sum("sold_quantity").collect():
        for k in (("product", r.product_code), ("division", division[r.product_code]), ("company", "all")):
            sold[*k, r.date.replace(day=1)] += r[2]
    assert {k[1] for k in forecast if k[0] == "product"} == {p for level, p, date in sold if level == "product" and date < CUTOFF}
    for level, share, more in (("product", 0.9, 0), ("division", 1, 0.1), ("company", 1, 0.1)):
        rows = [k for k in forecast if k[0] == level]
        ours = sum(abs(forecast[k] - sold.get(k, 0)) for k in rows)
        last_year = sum(abs(sold.get((*k[:2], month_after(k[2], -12)), 0) - sold.get(k, 0)) for k in rows)
        assert ours <= share * last_year + more * sum(sold.get(k, 0) for k in rows), level


def test_later_sales_young_products_and_odd_input(spark):
    # made-up products: "old" sells 10 a month for two years, "new" 30 for two months, "gone" stopped long ago
    rows = [(month_after(CUTOFF, -i), "old", 10) for i in range(1, 25)] + [(month_after(CUTOFF, -i), "new", 30) for i in (1, 2)] + [(dt.date(2018, 1, 1), "gone", 5)]
    products = spark.createDataFrame([("old", "a"), ("new", "a"), ("gone", "b"), ("later", "b")], "product_code string, division string")

    def forecast(rows, months=3):
        sales = spark.createDataFrame(rows, "date date, product_code string, sold_quantity long")
        return {(r.date, r.level, r.member): r.forecast_quantity for r in coherent_forecast(sales, products, CUTOFF, months).collect()}

    found = forecast(rows)
    assert len(found) == 3 * (3 + 2 + 1) and found == forecast(rows + [(CUTOFF, "old", 9999), (CUTOFF, "later", 7)])
    first = {k[1:]: n for k, n in found.items() if k[0] == CUTOFF}
    assert first["product", "gone"] == first["division", "b"] == 0 and abs(first["product", "new"] - 3 * first["product", "old"]) <= 2
    assert forecast([]) == {}
    for cutoff, horizon in ((dt.date(2021, 9, 2), 3), (CUTOFF, 13)):
        with pytest.raises(ValueError):
            coherent_forecast(products, products, cutoff, horizon)

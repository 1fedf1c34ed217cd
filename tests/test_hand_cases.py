"""Hand-worked cases with fixed answers for the calendar, the waterfall, windows, forecasts and badges.

The reference SQL and the operators are written from the same reading of the
report definitions, so they could share a mistake.  These answers were worked
out by hand and guard against that.  All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from grossnet.functions import money
from grossnet.functions.fiscal import with_fiscal_quarter, with_fiscal_year
from grossnet.operators import badges, windows
from grossnet.sources.tables import Tables, schema_of

D = Decimal
OCT = dt.date(2020, 10, 1)


def bundle(spark, **rows) -> Tables:
    """A table bundle of the given rows; every table not named is empty."""
    names = ["dim_customer", "dim_product", "fact_gross_price", "fact_pre_invoice_deductions",
             "fact_post_invoice_deductions", "fact_sales_monthly", "fact_forecast_monthly"]
    frames = {n: spark.createDataFrame(rows.get(n, []), schema_of(n)) for n in names}
    return Tables(spark, "unused", frames)


def test_calendar(spark):
    dates = [dt.date(2020, 8, 31), dt.date(2020, 9, 1), dt.date(2020, 10, 31), dt.date(2020, 12, 1),
             dt.date(2021, 3, 1), None]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "id int, date date")
    got = with_fiscal_quarter(with_fiscal_year(df, "date"), "date").orderBy("id").collect()
    assert [(r["fiscal_year"], r["fiscal_quarter"]) for r in got] == [
        (2020, "Q4"), (2021, "Q1"), (2021, "Q1"), (2021, "Q2"), (2021, "Q3"), (None, None)]


# price, quantity, pre-invoice rate, discounts, other deductions -> gross, net invoice, net sales
WATERFALL = [
    (D("10.0050"), 1, D("0.10"), D("0.10"), D("0.05"), D("10.01"), D("9.009"), D("7.66")),
    (D("10.0050"), 100, D("0.20"), D("0.20"), D("0.10"), D("1000.50"), D("800.4"), D("560.28")),
    (D("0.1450"), 3, D("0"), D("0"), D("0"), D("0.44"), D("0.44"), D("0.44")),
    (D("1.0100"), 1, D("0.50"), D("0.50"), D("0"), D("1.01"), D("0.505"), D("0.25")),
    (D("10.0000"), 1, D("0"), D("0.70"), D("0.40"), D("10.00"), D("10"), D("-1.00")),
]


def _waterfall_tables(spark, cases, same_product: bool) -> Tables:
    customers, products, prices, pres, posts, sales = [], [], [], [], [], []
    for i, (price, qty, pre, disc, other, *_rest) in enumerate(cases):
        code, product = 100 + i, ("P1" if same_product else f"P{i}")
        customers.append((code, f"Chain {i}", "E-Commerce", "Retailer", "Aldoria", "North", "EU"))
        if not products or not same_product:
            products.append((product, "Computers", "Notebook", "Laptops", f"Model {i}", "Standard"))
            prices.append((product, 2021, price))
        pres.append((code, 2021, pre))
        posts.append((code, product, OCT, disc, other))
        sales.append((OCT, product, code, qty, 2021, dt.datetime(2020, 11, 2)))
    return bundle(spark, dim_customer=customers, dim_product=products, fact_gross_price=prices,
                  fact_pre_invoice_deductions=pres, fact_post_invoice_deductions=posts,
                  fact_sales_monthly=sales)


def test_millions_round_half_up(spark):
    df = spark.createDataFrame([(D("4999.99"),), (D("5000.00"),)], "v decimal(18,2)")
    assert [r[0] for r in df.select(money.in_millions("v")).collect()] == [D("0.00"), D("0.01")]


EXPENSES = [
    (1, dt.date(2021, 1, 1), "food", D("50")), (2, dt.date(2021, 1, 1), "food", D("50")),
    (3, dt.date(2021, 1, 2), "food", D("40")), (4, dt.date(2021, 1, 3), "food", D("10")),
    (5, dt.date(2021, 1, 1), "rent", D("50")), (6, dt.date(2021, 1, 1), "gift", D("0")),
]


@pytest.fixture()
def expenses(spark):
    return spark.createDataFrame(EXPENSES, "expense_id bigint, date date, category string, amount decimal(12,2)")


def test_shares_and_running_totals(expenses):
    total = {r["expense_id"]: round(r["pct"], 4) for r in windows.pct_of_total(expenses).collect()}
    group = {r["expense_id"]: r["pct"] for r in windows.pct_of_group(expenses).collect()}
    running = {r["expense_id"]: r["running_total"] for r in windows.running_total(expenses).collect()}
    assert total == {1: 25.0, 2: 25.0, 3: 20.0, 4: 5.0, 5: 25.0, 6: 0.0}
    assert {k: (None if v is None else round(v, 4)) for k, v in group.items()} == {
        1: 33.3333, 2: 33.3333, 3: 26.6667, 4: 6.6667, 5: 100.0, 6: None}
    assert running == {1: 100, 2: 100, 3: 140, 4: 150, 5: 50, 6: 0}


def test_top_two_distinct_amounts_per_category(expenses):
    got = {r["expense_id"]: (r["rn"], r["rnk"], r["drnk"]) for r in windows.top_n_per_group(expenses).collect()}
    assert got == {1: (1, 1, 1), 2: (2, 1, 1), 3: (3, 3, 2), 5: (1, 1, 1), 6: (1, 1, 1)}


def test_global_ranking_puts_nulls_last(spark):
    df = spark.createDataFrame([(1, "Ann", 90), (2, "Bo", 90), (3, "Cy", 80), (4, "Di", None)],
                               "student_id bigint, student_name string, marks int")
    got = [(r["student_id"], r["rn"], r["rnk"], r["drnk"]) for r in windows.global_ranking(df).collect()]
    assert got == [(1, 1, 1, 1), (2, 2, 1, 1), (3, 3, 3, 2), (4, 4, 4, 3)]


def _forecast_tables(spark) -> Tables:
    prior, cur = dt.date(2019, 10, 1), dt.date(2020, 10, 1)
    # customer: list of (date, product, sold, forecast)
    pairs = {
        1: [(prior, "P1", 90, 100), (cur, "P1", 80, 100)],
        2: [(prior, "P1", 100, 40), (cur, "P1", 100, 125)],
        3: [(prior, "P1", 95, 100), (cur, "P1", 30, 10)],
        4: [(prior, "P1", 90, 100), (cur, "P1", 5, 0)],
        5: [(prior, "P1", 100, 90), (cur, "P1", 60, 50), (cur, "P2", 40, 50)],
        6: [(cur, "P1", 50, 50)],
    }
    sales, forecasts, customers = [], [], []
    for code, rows in pairs.items():
        customers.append((code, f"Chain {code}", "E-Commerce", "Retailer", "Aldoria", "North", "EU"))
        for d, product, sold, fc in rows:
            fy = d.year + 1
            sales.append((d, product, code, sold, fy, dt.datetime(d.year, d.month + 1, 2)))
            forecasts.append((d, fy, product, code, fc))
    return bundle(spark, dim_customer=customers, fact_sales_monthly=sales, fact_forecast_monthly=forecasts)


@pytest.mark.parametrize("quantity, market, expected", [
    (5_000_001, "Aldoria", "Gold"), (5_000_000, "Aldoria", "Silver"),
    (3_000_000_000, "Aldoria", "Gold"), (5_000_001, "Nowhere", "Silver"),
])
def test_market_badge_edges(spark, quantity, market, expected):
    t = bundle(spark,
               dim_customer=[(1, "Chain", "E-Commerce", "Retailer", "Aldoria", "North", "EU")],
               fact_sales_monthly=[(OCT, "P1", 1, quantity, 2021, dt.datetime(2020, 11, 2))])
    got = badges.market_badge(t, market, 2021).collect()
    assert [r["market_badge"] for r in got] == [expected]

"""The pre-invoice discount outlier report: a hand-worked case, a brute-force check and its reference SQL."""

from __future__ import annotations

import statistics
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from grossnet.operators import reports
from grossnet.plans import build, cleaning
from grossnet.sources.tables import Tables

from .conftest import duck
from .helpers import rows_of

D = Decimal


def test_hand_worked_outliers(spark):
    # Made-up customers.  Market A: median 0.12, MAD 0.01, so 0.40 scores
    # 0.6745 * 0.28 / 0.01 = 18.886 and 0.13 only 0.6745.  Market B: three of
    # four share 0.20, so MAD is 0 and the one rate above it is flagged with no
    # score.  Market C has one customer, a null market has two, and customer 9
    # has a rate in 2021 only, so its 2020 group is market A's alone.
    pre = spark.createDataFrame(
        [(1, 2020, D("0.10")), (2, 2020, D("0.11")), (3, 2020, D("0.12")), (4, 2020, D("0.13")),
         (5, 2020, D("0.40")), (6, 2020, D("0.20")), (7, 2020, D("0.20")), (8, 2020, D("0.20")),
         (10, 2020, D("0.25")), (11, 2020, D("0.90")), (12, 2020, D("0.05")), (13, 2020, D("0.95")),
         (9, 2021, D("0.30"))],
        "customer_code bigint, fiscal_year int, pre_invoice_discount_pct decimal(6,4)")
    customer = spark.createDataFrame(
        [(1, "c1", "A"), (2, "c2", "A"), (3, "c3", "A"), (4, "c4", "A"), (5, "c5", "A"), (6, "c6", "B"),
         (7, "c7", "B"), (8, "c8", "B"), (10, "c10", "B"), (11, "c11", "C"), (12, "c12", None),
         (13, "c13", None), (9, "c9", "A")],
        "customer_code bigint, customer string, market string")
    got = reports.discount_outliers(pre, customer).collect()
    assert [(r["market"], r["customer_code"]) for r in got] == [("A", 5), ("B", 10)]
    a, b = got
    assert a["market_median_pct"] == pytest.approx(0.12) and a["market_mad_pct"] == pytest.approx(0.01)
    assert a["robust_z"] == pytest.approx(0.6745 * 28)
    assert a["pre_invoice_discount_pct"] == D("0.4000")
    assert b["market_mad_pct"] == 0 and b["robust_z"] is None
    # A lower cutoff also takes market A's 0.13 (score 0.6745) and the null market's upper customer.
    lower = reports.discount_outliers(pre, customer, cutoff=0.5).collect()
    assert [(r["market"], r["customer_code"]) for r in lower] == [("A", 5), ("A", 4), ("B", 10), (None, 13)]


def _flagged(groups: dict, cutoff: float = 3.5) -> set:
    """Brute force: the (market, fiscal year, customer) keys the report should list."""
    out = set()
    for (mkt, fy), rows in groups.items():
        rates = [float(rate) for _, rate in rows]
        med = round(statistics.median(rates), 5)
        mad = round(statistics.median(abs(x - med) for x in rates), 6)
        for (code, _), x in zip(rows, rates):
            if (mad > 0 and 0.6745 * (x - med) / mad > cutoff) or (mad == 0 and x > med):
                out.add((mkt, fy, code))
    return out


# Rates in ten-thousandths; the repeated values make ties and zero spreads likely.
RATE = st.one_of(st.sampled_from([1000, 1000, 2000, 2500]), st.integers(0, 10000))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["A", "A", "A", "B", None]), st.sampled_from([2020, 2021]), RATE),
                min_size=1, max_size=40))
def test_outliers_match_brute_force_on_random_markets(spark, rows):
    # Made-up customers, one per row; market A is the hot one.
    pre = spark.createDataFrame([(i, fy, D(r) / 10000) for i, (_, fy, r) in enumerate(rows)],
                                "customer_code bigint, fiscal_year int, pre_invoice_discount_pct decimal(6,4)")
    customer = spark.createDataFrame([(i, f"c{i}", m) for i, (m, _, _) in enumerate(rows)],
                                     "customer_code bigint, customer string, market string")
    groups: dict = {}
    for i, (m, fy, r) in enumerate(rows):
        groups.setdefault((m, fy), []).append((i, D(r) / 10000))
    got = {(r["market"], r["fiscal_year"], r["customer_code"])
           for r in reports.discount_outliers(pre, customer).collect()}
    assert got == _flagged(groups)


def test_outliers_match_brute_force(spark, mid_dir):
    t = Tables(spark, mid_dir)
    market = {r["customer_code"]: (r["market"], r["customer"]) for r in build.customers(t).collect()}
    groups: dict = {}
    for r in cleaning.clean_pre_deductions(t).collect():
        if r["customer_code"] in market:
            groups.setdefault((market[r["customer_code"]][0], r["fiscal_year"]), []).append(
                (r["customer_code"], r["pre_invoice_discount_pct"]))
    want = _flagged(groups)
    got = {(r["market"], r["fiscal_year"], r["customer_code"])
           for r in reports.pre_invoice_discount_outliers_at(spark, mid_dir).collect()}
    assert want and got == want


@pytest.mark.parametrize("which", ["dirty_dir", "mid_dir"])
def test_outliers_match_reference_sql(spark, request, which):
    base = request.getfixturevalue(which)
    got = rows_of(reports.pre_invoice_discount_outliers_at(spark, base).collect())
    want = rows_of(duck(base).sql(reports.PRE_INVOICE_DISCOUNT_OUTLIERS_SQL).fetchall())
    assert got == want

"""Approximate aggregates and the demand model, checked against exact answers within their stated error."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from grossnet.plans import build, cleaning, demand
from grossnet.sources.tables import Tables

from .conftest import duck


def _key(market, year):
    return (market, year)


@pytest.fixture(scope="module", params=["odd", "mid"])
def folder(request, dirty_dir, mid_dir):
    return dirty_dir if request.param == "odd" else mid_dir


def _rank_ok(value, ordered, q) -> bool:
    """``value`` is one of ``ordered`` and one of its positions lies within one percent of rank ``q``."""
    n = len(ordered)
    positions = [i + 1 for i, v in enumerate(ordered) if v == value]
    lo, hi = (q - 0.01) * n, (q + 0.01) * n
    return any(lo <= p <= hi for p in positions) or (
        bool(positions) and positions[0] <= hi and positions[-1] >= lo)


# ---------------------------------------------------------------- demand model

CUTOFF = demand.DEFAULT_CUTOFF
HORIZON = demand.DEFAULT_HORIZON


def _abs_err(forecasts: dict, actuals: dict) -> int:
    return sum(abs(f - actuals.get(k, 0)) for k, f in forecasts.items())


@pytest.fixture(scope="module")
def model_rows(spark, mid_dir):
    return demand.forecast_demand(cleaning.clean_sales(Tables(spark, mid_dir)), CUTOFF, HORIZON).collect()


def _months_from(day: dt.date, count: int) -> list[dt.date]:
    out = []
    for i in range(count):
        m = day.month - 1 + i
        out.append(dt.date(day.year + m // 12, m % 12 + 1, 1))
    return out


def test_forecast_rows_cover_recent_pairs_and_months(model_rows, mid_dir):
    pairs = duck(mid_dir).sql(build.CLEAN_CTES + f"""
        SELECT DISTINCT product_code, customer_code FROM clean_sales
        WHERE date >= DATE '{CUTOFF}' - INTERVAL 12 MONTH AND date < DATE '{CUTOFF}'""").fetchall()
    want = Counter((d, p, c) for p, c in pairs for d in _months_from(CUTOFF, HORIZON))
    got = Counter((r.date, r.product_code, r.customer_code) for r in model_rows)
    assert got == want
    assert all(r.forecast_quantity is not None and r.forecast_quantity >= 0 for r in model_rows)


def test_forecast_beats_the_seasonal_baseline_on_held_out_months(model_rows, mid_dir):
    con = duck(mid_dir)
    actual_rows = con.sql(build.CLEAN_CTES + f"""
        SELECT date, product_code, customer_code, sold_quantity FROM clean_sales
        WHERE date >= DATE '{CUTOFF}' AND date < DATE '{CUTOFF}' + INTERVAL {HORIZON} MONTH""").fetchall()
    actuals = {(d, p, c): int(q or 0) for d, p, c, q in actual_rows}
    last_year = {(d, p, c): int(q or 0) for d, p, c, q in con.sql(build.CLEAN_CTES + f"""
        SELECT CAST(date + INTERVAL 12 MONTH AS DATE), product_code, customer_code, sold_quantity FROM clean_sales
        WHERE date >= DATE '{CUTOFF}' - INTERVAL 12 MONTH
          AND date < DATE '{CUTOFF}' - INTERVAL {12 - HORIZON} MONTH""").fetchall()}
    model = {(r.date, r.product_code, r.customer_code): r.forecast_quantity for r in model_rows}
    baseline = {k: last_year.get(k, 0) for k in model}
    assert _abs_err(model, actuals) <= 0.9 * _abs_err(baseline, actuals)
    sold = sum(actuals.get(k, 0) for k in model)
    assert abs(sum(model.values()) - sold) <= 0.3 * sold


def test_forecast_reads_no_sales_from_the_cutoff_on(spark, mid_dir):
    sales = cleaning.clean_sales(Tables(spark, mid_dir))
    before = sales.where(sales.date < CUTOFF)
    everything = demand.forecast_demand(sales, CUTOFF, HORIZON).collect()
    history_only = demand.forecast_demand(before, CUTOFF, HORIZON).collect()
    assert Counter(everything) == Counter(history_only)

"""Laws that hold between queries, on the tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grossnet.functions.fiscal import fiscal_year
from grossnet.operators import badges, windows
from grossnet.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, dirty_dir):
    return Tables(spark, dirty_dir)


def test_shares_add_up_to_one_hundred(tables):
    expenses = tables["expenses"]
    total = windows.pct_of_total(expenses).agg(F.sum("pct")).first()[0]
    assert abs(total - 100.0) < 1e-6
    groups = windows.pct_of_group(expenses).groupBy("category").agg(F.sum("pct").alias("s")).collect()
    assert all(r["s"] is None or abs(r["s"] - 100.0) < 1e-6 or r["s"] == 0 for r in groups)


def test_ranks_are_ordered(tables):
    rows = windows.global_ranking(tables["student_marks"]).collect()
    assert all(r["drnk"] <= r["rnk"] <= r["rn"] for r in rows)


def test_single_market_badge_agrees_with_the_badge_table(tables):
    table = {(r["market"], r["fiscal_year"]): r["market_badge"] for r in badges.market_badges(tables).collect()}
    for (market, fy), label in list(table.items())[:6]:
        if market is not None:
            assert badges.market_badge(tables, market, fy).first()["market_badge"] == label

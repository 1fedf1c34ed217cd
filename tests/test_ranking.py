"""Parallel row numbers and ranks against Spark's plain window functions.

The rows are made up for the test: one group holds a third of them, values
repeat so that ties span partitions, and both values and group keys can be null.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from grossnet.operators.windows import global_ranking, top_n_per_group

from .helpers import rows_of


def _rows(seed: int, n: int = 1500):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        group = "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", None])
        value = None if rng.random() < 0.05 else rng.randint(0, 40)
        out.append((i, group, value))
    return out


@pytest.fixture(scope="module", params=[1, 2])
def ledger(spark, request):
    return spark.createDataFrame(_rows(request.param), "id bigint, grp string, amount int").repartition(5)


def _plain(df, by):
    order = [F.col("amount").desc_nulls_last()]
    w = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy(*order)
    return df.select(
        "*",
        F.row_number().over(w.orderBy(*order, F.col("id").asc())).alias("rn"),
        F.rank().over(w).alias("rnk"),
        F.dense_rank().over(w).alias("drnk"),
    )


def test_global_ranking_orders_by_row_number(ledger):
    got = global_ranking(ledger, "amount", ["id"]).collect()
    assert [r["rn"] for r in got] == list(range(1, len(got) + 1))
    want = {r["id"]: (r["rn"], r["rnk"], r["drnk"]) for r in _plain(ledger, []).collect()}
    assert all(want[r["id"]] == (r["rn"], r["rnk"], r["drnk"]) for r in got)


def test_top_n_per_group_keeps_the_two_highest_distinct_values(ledger):
    got = top_n_per_group(ledger, "amount", "grp", 2, ("id",)).select("id", "grp", "amount", "rn", "rnk", "drnk")
    want = _plain(ledger, ["grp"]).where(F.col("drnk") <= 2).select("id", "grp", "amount", "rn", "rnk", "drnk")
    assert sorted(rows_of(got.collect()), key=repr) == sorted(rows_of(want.collect()), key=repr)

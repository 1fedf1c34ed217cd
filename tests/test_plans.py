"""Physical plans: limits, pushed filters and the absence of Python evaluation on the hot paths."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from grossnet.operators import badges, reports, windows
from grossnet.plans import build, cleaning, storage
from grossnet.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Tables(spark, small_dir)


def test_badge_date_range_reaches_the_sales_scan(tables):
    plan = plan_of(badges.market_badge(tables, "Aldoria", 2021))
    assert "GreaterThanOrEqual(date,2020-09-01)" in plan and "LessThan(date,2021-09-01)" in plan


def test_top_n_per_group_limits_before_the_shuffle(tables):
    assert "WindowGroupLimit" in plan_of(windows.highest_values(tables["expenses"], "amount", "category", 2))


@pytest.mark.parametrize("make", [
    lambda t: build.clean_net_sales(t),
    lambda t: reports.customer_share_of_market(build.clean_net_sales(t)),
    lambda t: windows.global_ranking(t["student_marks"]),
])
def test_no_python_evaluation(tables, make):
    plan = plan_of(make(tables))
    assert not any(node in plan for node in PYTHON_NODES)


def test_sales_and_deductions_are_each_shuffled_once(tables):
    # Both are grouped by their key, and then joined on it where they are.
    lines = plan_of(build.clean_net_sales(tables)).splitlines()
    assert sum("hashpartitioning" in line and "date#" in line for line in lines) == 2


def test_derived_columns_are_added_after_the_last_shuffle(spark, scratch, monkeypatch):
    plans = []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda w, path: (plans.append(w._df), write(w, path))[1])
    rows = spark.range(8).withColumn("month", F.col("id") % 2)
    storage.write_table(rows, os.path.join(scratch, "t"), ["month"], lambda r: r.withColumn("twice", F.col("id") * 2))
    lines = plan_of(plans[0]).splitlines()
    at = [next(i for i, line in enumerate(lines) if text in line) for text in ("AS twice", "hashpartitioning")]
    assert at == sorted(at)
    assert storage.read_table(spark, os.path.join(scratch, "t"), "twice bigint").agg(F.sum("twice")).first()[0] == 56


def test_top_five_reports_read_the_sales_once(tables):
    plan = plan_of(build.top5_reports(build.clean_net_sales(tables), cleaning.conformed_customers(tables)))
    assert sum("FileScan" in line and "loaded_at#" in line for line in plan.splitlines()) == 1


def test_global_ranking_gathers_only_partition_counts(tables):
    # The offsets of each sorted partition come from a table of one row per
    # partition; that table, never the ranked rows, is the input of any
    # single-partition exchange.
    lines = plan_of(windows.global_ranking(tables["student_marks"])).splitlines()
    gathered = [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert all("HashAggregate(keys=[_part" in line for line in gathered)


def test_partitioned_writes_give_each_small_month_one_file(spark, scratch):
    # Rows of three months spread over eight input partitions.
    rows = spark.range(0, 3000, 1, 8).select(
        (F.col("id") % 3).cast("int").alias("month"), F.col("id").alias("value"))
    path = os.path.join(scratch, "table")
    storage.write_table(rows, path, ["month"])
    storage.replace_partitions(rows.where(F.col("month") == 1), path, ["month"])
    for m in range(3):
        files = [f for f in os.listdir(os.path.join(path, f"month={m}")) if f.endswith(".parquet")]
        assert len(files) == 1, (m, files)
    assert storage.read_table(spark, path, "value bigint, month int").count() == 3000

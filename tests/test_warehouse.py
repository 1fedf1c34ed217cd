"""The published catalog, the nightly build, the badge history and names matched without case or accents."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from grossnet.functions.fiscal import sql_functions
from grossnet.plans import build, catalog
from grossnet.sources.tables import SCHEMAS, Tables
from grossnet.streaming import badge_history

from .helpers import same_bag


@pytest.fixture()
def copied(spark, small_dir, scratch) -> Tables:
    """The smallest tables in folders of their own, so that a test can change them."""
    for name in SCHEMAS:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch}/tables/{name}.parquet")
    return Tables(spark, f"{scratch}/tables")


def test_publishing_keeps_tables_that_spark_owns(spark, copied):
    spark.sql("CREATE DATABASE IF NOT EXISTS test_owned LOCATION '" + os.path.dirname(copied.base_dir) + "/owned'")
    spark.range(3).write.mode("overwrite").saveAsTable("test_owned.dim_customer")
    with pytest.raises(ValueError):
        catalog.publish_sales_catalog(copied, "test_owned", "test_office")
    assert spark.table("test_owned.dim_customer").count() == 3


def test_session_functions_give_fiscal_periods(spark):
    sql_functions(spark)
    assert tuple(spark.sql("SELECT get_fiscal_year(DATE '2020-08-31'), get_fiscal_quarter(DATE '2020-12-01')").first()) == (2020, "Q2")


def test_badge_history_is_the_same_in_one_batch_and_in_many_with_a_stop(spark, dirty_tables, scratch, monkeypatch):
    raw = dirty_tables["fact_sales_monthly"].where("date < '2018-07-01'")
    marks = [dt.datetime(2017, 1, 1), dt.datetime(2018, 1, 2, 12), dt.datetime(2018, 3, 2, 6), dt.datetime(2018, 6, 1), dt.datetime(2030, 1, 1)]
    raw.coalesce(1).write.parquet(f"{scratch}/whole")
    whole = badge_history.streaming_badge_history(dirty_tables, f"{scratch}/whole", f"{scratch}/one")
    merge, calls = badge_history.merge_sales_batch, []

    def stop_once(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")
        return merge(*args)

    monkeypatch.setattr(badge_history, "merge_sales_batch", stop_once)
    os.makedirs(f"{scratch}/parts")
    for i, (a, b) in enumerate(zip(marks, marks[1:])):
        rows = raw.where((F.col("loaded_at") >= F.lit(a)) & (F.col("loaded_at") < F.lit(b)))
        rows.coalesce(1).write.parquet(f"{scratch}/batch{i}")
        part = next(f for f in os.listdir(f"{scratch}/batch{i}") if f.endswith(".parquet"))
        shutil.copy(f"{scratch}/batch{i}/{part}", f"{scratch}/parts/{i}.parquet")
        try:
            many = badge_history.streaming_badge_history(dirty_tables, f"{scratch}/parts", f"{scratch}/many")
        except Exception:
            many = badge_history.streaming_badge_history(dirty_tables, f"{scratch}/parts", f"{scratch}/many")
    assert len(calls) == 5 and whole.count() > 50
    assert same_bag(many.collect(), whole.collect())


def test_names_match_without_case_and_accents_when_asked(spark, scratch):
    rows = [(1, "Café", "E-Commerce", "Direct", "North"), (2, "CAFE", "E-Commerce", "Direct", "NORTH"), (3, "Tea", "E-Commerce", "Direct", None)]
    spark.createDataFrame(rows, "customer_code long, customer string, platform string, channel string, market string").withColumns(
        {"sub_zone": F.lit("x"), "region": F.lit("EU")}).write.parquet(f"{scratch}/dim_customer.parquet")
    exact, loose = Tables(spark, scratch)["dim_customer"], Tables(spark, scratch, collation="UNICODE_CI_AI")["dim_customer"]
    assert exact.groupBy("customer").count().count() == 3 and loose.groupBy("customer").count().count() == 2
    assert exact.alias("a").join(exact.alias("b"), "customer").count() == 3 and loose.alias("a").join(loose.alias("b"), "customer").count() == 5
    assert loose.where("market = 'north'").count() == 2 and exact.where("market = 'north'").count() == 0

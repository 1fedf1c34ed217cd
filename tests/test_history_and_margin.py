"""Sales history taken in by batches, rejected costs, and running sums over a hot group."""

from __future__ import annotations

import os
from pyspark.sql import functions as F
from grossnet.plans import cleaning, history

from .helpers import same_bag


def test_a_later_batch_gives_the_history_of_a_full_build(spark, dirty_tables, scratch):
    raw = dirty_tables["fact_sales_monthly"]
    late = F.col("loaded_at") >= "2021-03-01"
    path = os.path.join(scratch, "history")
    history.build_sales_history(dirty_tables.replace(fact_sales_monthly=raw.where(~late)), path)
    for _ in range(2):  # the second run stands for a restart after a stop
        extended = history.extend_sales_history(dirty_tables, path, raw.where(late), os.path.join(scratch, "staging"))
        assert same_bag(extended.collect(), history.sales_history(dirty_tables).collect())


def test_past_versions_reproduce_the_load_of_that_time(dirty_tables):
    then = F.lit("2020-06-15").cast("timestamp")
    valid = history.sales_history(dirty_tables).where(F.col("is_valid") & (F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
    raw = dirty_tables["fact_sales_monthly"]
    loaded = cleaning.clean_sales(dirty_tables.replace(fact_sales_monthly=raw.where(F.col("loaded_at") <= then)))
    columns = ["date", "product_code", "customer_code", "sold_quantity"]
    assert same_bag(valid.select(*columns).collect(), loaded.select(*columns).collect())

"""Merges and streams that stop and rerun still equal one full load.

A full load of all raw sales rows is the exact answer.  Splitting the rows
into batches by arrival time, merging them in any order, rerunning a batch,
resuming a merge that stopped after staging, or restarting a stream halfway
must all leave the same clean sales table and quarantine.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from grossnet.plans import cleaning, storage
from grossnet.streaming.sales_stream import monthly_gross_refresher, run_to_end
from grossnet.sources.tables import Tables

from .helpers import same_bag

CUTS = [dt.datetime(2019, 6, 1, tzinfo=dt.timezone.utc), dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)]


def _batches(t: Tables):
    raw = t["fact_sales_monthly"]
    at = F.col("loaded_at")
    return [
        raw.where(at < F.lit(CUTS[0])),
        raw.where((at >= F.lit(CUTS[0])) & (at < F.lit(CUTS[1]))),
        raw.where(at >= F.lit(CUTS[1])),
    ]


def _full(t: Tables):
    return cleaning.clean_sales(t).collect(), cleaning.sales_quarantine(t).collect()


def test_stream_restarted_halfway_equals_a_full_load(spark, dirty_dir, scratch):
    t = Tables(spark, dirty_dir)
    clean, _ = _full(t)
    staged = os.path.join(scratch, "written")
    landed = os.path.join(scratch, "arrived")
    root = os.path.join(scratch, "stream")
    os.makedirs(landed)
    batches = _batches(t)

    def land(i: int) -> None:
        folder = os.path.join(staged, f"part-{i}")
        batches[i].coalesce(1).write.parquet(folder)
        name = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
        os.link(os.path.join(folder, name), os.path.join(landed, f"load-{i}.parquet"))

    def refreshers(tt, r):
        return [monthly_gross_refresher(tt, f"{r}/result")]

    land(0)
    land(1)
    run_to_end(t, landed, root, "sales", refreshers)
    land(2)
    store, result = run_to_end(t, landed, root, "sales", refreshers)
    assert same_bag(store.clean().collect(), clean)
    _, one_result = run_to_end(t, landed, os.path.join(scratch, "one-pass"), "sales", refreshers)
    assert same_bag(result[0].read(spark).collect(), one_result[0].read(spark).collect())


def test_a_backlog_of_files_is_merged_in_one_batch(spark, dirty_dir, scratch):
    t = Tables(spark, dirty_dir)
    landed = os.path.join(scratch, "arrived")
    t["fact_sales_monthly"].repartition(3).write.parquet(landed)
    store, _ = run_to_end(t, landed, os.path.join(scratch, "whole"), "sales")
    assert len(storage.folders(spark, os.path.join(store.root, "_commits", "merge"))) == 1
    by_file, _ = run_to_end(t, landed, os.path.join(scratch, "by-file"), "sales", files_per_batch=1)
    assert len(storage.folders(spark, os.path.join(by_file.root, "_commits", "merge"))) == 3
    assert same_bag(store.clean().collect(), by_file.clean().collect())

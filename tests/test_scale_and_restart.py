"""Row numbers on large tables, merges that stop in their first batch, exports, schema checks and views."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from grossnet.plans import export
from grossnet.sources.tables import SchemaMismatch, Tables, conform
from tests.helpers import same_bag


def test_exported_text_survives_quotes_and_line_breaks(spark, scratch):
    rows = [(dt.date(2021, 3, 1), "P1", 'a "b", c', "x\ny", 1, None, None), (dt.date(2021, 3, 1), "P2", " p ", "", 2, None, None)]
    df = spark.createDataFrame(rows, export.EXPORT_SCHEMA)
    path = os.path.join(scratch, "out")
    assert same_bag(export.export_csv(df, path).collect(), rows)
    text = "".join(open(os.path.join(path, f), newline="").read() for f in os.listdir(path) if f.endswith(".csv"))
    assert '"a ""b"", c"' in text


def test_a_quantity_with_decimals_is_a_schema_mismatch(spark, small_dir):
    raw = Tables(spark, small_dir).raw("fact_sales_monthly")
    with pytest.raises(SchemaMismatch):
        conform(raw.withColumn("sold_quantity", F.lit(2.75).cast("decimal(10,2)")), "fact_sales_monthly")
    with pytest.raises(SchemaMismatch):
        conform(raw.drop("product_code"), "fact_sales_monthly")
    assert conform(raw.withColumn("sold_quantity", F.lit(2).cast("int")), "fact_sales_monthly").schema["sold_quantity"].dataType.simpleString() == "bigint"

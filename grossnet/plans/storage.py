"""Writing and reading materialised tables, and commit markers for resumable jobs.

Tables are Parquet folders, usually partitioned.  Jobs that change a table in
place replace only the partitions they touched, with Spark's dynamic partition
overwrite.  Every stored row carries a ``_row`` flag: data rows have it set,
and a replaced partition that ends up with no data holds one placeholder row
without it, so a partition can be emptied without deleting any folder.
Readers see data rows only.

Partitioned writes first rebalance the rows on the partition columns.  A task
writes one file per partition value it holds, so without it every task would
write a small file into every month in its rows.  With it, adaptive execution
gives each month whole tasks, splits a large month into tasks of the advisory
size (``spark.sql.adaptive.advisoryPartitionSizeInBytes``) and packs small
months together, so files stay near that size at any scale.

A step that must take effect once is made resumable in two phases: the new
content of the touched partitions is written to a staging folder (which also
cuts the lineage), then swapped into the table, and a marker records the step
as done.  A rerun skips steps with a marker and redoes a swap from a complete
staging folder, so a stop at any point neither loses nor doubles rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_FLAG = "_row"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``; none if it doesn't exist."""
    fs, p = _fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()] if fs.exists(p) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its _SUCCESS file exists)."""
    return exists(spark, os.path.join(path, "_SUCCESS"))


def _struct(schema: str | T.StructType) -> T.StructType:
    return T._parse_datatype_string(schema) if isinstance(schema, str) else schema


def _flagged(df: DataFrame) -> DataFrame:
    return df.withColumn(ROW_FLAG, F.lit(True))


def _by_partition(df: DataFrame, partition_by: list[str]) -> DataFrame:
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                derive: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write ``df`` as the whole content of the table at ``path``.

    ``derive`` adds columns computed from those of ``df``; they are added after the rows are rebalanced, so no shuffle carries them.
    """
    rows = _flagged(df)
    if partition_by:
        rows = _by_partition(rows, partition_by)
    if derive:
        rows = derive(rows)
    w = rows.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str],
                       touched: DataFrame | None = None, derive: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Replace the partitions of the table at ``path`` that ``df`` or ``touched`` name.

    ``touched`` lists partition values (columns ``partition_by``) to replace even
    when ``df`` has no rows for them; those partitions end up empty.  ``derive`` is
    that of ``write_table``.
    """
    rows = _flagged(df)
    if touched is not None:
        blank = touched.select(*partition_by).distinct()
        for f in rows.schema.fields:
            if f.name not in partition_by:
                blank = blank.withColumn(f.name, F.lit(None).cast(f.dataType))
        rows = rows.unionByName(blank.withColumn(ROW_FLAG, F.lit(None).cast("boolean")))
    rows = _by_partition(rows, partition_by)
    if derive:
        rows = derive(rows)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_table(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The data rows of the table at ``path``, with ``schema`` (partition columns included)."""
    st = _struct(schema)
    full = T.StructType(list(st.fields) + [T.StructField(ROW_FLAG, T.BooleanType())])
    df = spark.read.schema(full).parquet(path)
    return df.where(F.col(ROW_FLAG)).select(*[F.col(f.name) for f in st.fields])


def mark_done(spark: SparkSession, marker: str) -> None:
    """Record a finished step: a one-row table whose _SUCCESS file is the marker."""
    spark.range(1).write.mode("overwrite").parquet(marker)


def stage(spark: SparkSession, content: DataFrame, staging: str, schema: str | T.StructType) -> DataFrame:
    """Write ``content`` to ``staging`` unless a complete copy is there; return the staged rows."""
    if not is_complete(spark, staging):
        write_table(content, staging)
    return read_table(spark, staging, schema)

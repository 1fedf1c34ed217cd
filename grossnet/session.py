"""Spark session and storage helpers shared by the jobs.

Jobs that materialise tables write under the shared folder the cluster names
in ``spark.checkpoint.dir``, the same folder Spark uses to cut lineage, so that
every executor can read what another wrote and a lost executor loses nothing.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "grossnet") -> SparkSession:
    """A local session for command-line use and tests.

    Sets a checkpoint folder only when none is configured.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode one is created when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="grossnet-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    path = os.path.join(root, "grossnet-runs", f"{job}-{uuid.uuid4().hex[:12]}")
    return path

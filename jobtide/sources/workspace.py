"""The shared folder where jobs write snapshots, published tables and checkpoints.

On a cluster this is the folder named by ``spark.checkpoint.dir`` (a
shared file system every executor can reach).  Only a local-mode session
without that setting gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="jobtide-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Folder for this library's outputs inside the shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return root.rstrip("/") + "/jobtide"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job``."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so later steps neither repeat nor lose it."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

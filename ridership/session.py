"""Session helpers: the shared work folder, materialising and size-checked broadcasts.

Jobs write intermediate tables under the folder the cluster names in
``spark.checkpoint.dir``, so a lost executor never loses finished work and no
machine-local temporary folder is used on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a dimension side may have to be broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh temporary folder; a cluster
    session without one is an error, since a machine-local folder would not
    survive the loss of that machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="ridership-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job's output."""
    app = spark.sparkContext.applicationId or "app"
    return f"{shared_dir(spark)}/ridership/{app}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared folder and read it back.

    Cuts the lineage: later actions read the written table instead of
    recomputing the plan, and survive the loss of any executor.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    # The schema is known, so reading back needs no footer inference.
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is within ``max_rows``.

    Counting runs a job, so use this on sides that are cheap to count (a
    dimension table or a small aggregate). Beyond the bound the join falls
    back to a shuffle join chosen by the planner.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file functions can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)

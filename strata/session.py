"""Session-level helpers: table loading and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It comes from the session: the SparkContext checkpoint folder if one is set,
    else the `spark.checkpoint.dir` setting. Jobs never fall back to a
    machine-local folder, because executors on other hosts could not see it.
    """
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # a Spark Connect session: the server owns the checkpoint folder
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if context is not None:
            context.setCheckpointDir(configured)
        return configured
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a folder every executor can reach"
    )


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the shared folder, for one job's tables."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"

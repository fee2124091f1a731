"""Session helpers shared by the jobs.

The jobs format and truncate times in UTC, so every job entry point pins
the session time zone.  Jobs that write tables, checkpoints or models put
them under the shared folder that the cluster names in
``spark.checkpoint.dir``; that folder must be reachable from every
executor, so it is read from the session and never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Make times render and truncate in UTC for this session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for tables, checkpoints and models.

    That is ``spark.checkpoint.dir``, or else the checkpoint folder set on
    the SparkContext.
    """
    value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder shared by "
            "the driver and all executors")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the shared folder for ``DataFrame.checkpoint`` and return it."""
    root = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one run of a job under the shared folder.

    With ``run`` given the folder is stable, so a restarted job finds its
    checkpoint and output again; without it every call gets a new one.
    """
    return f"{shared_dir(spark)}/barflow/{job}/{run or uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Path of a stored table ``name`` under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str):
    """Read one stored table of a data folder."""
    return spark.read.parquet(table_path(root, name))

"""Session settings and small plan helpers every job relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def use_utc(spark: SparkSession) -> SparkSession:
    """All CRM times are UTC; naive timestamps are read and shown in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without one gets a fresh temporary folder; on a
    cluster a machine-local folder would not survive a lost executor, so a
    missing setting is an error there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="dealflow-checkpoint-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a result that several reports reuse.

    A reliable checkpoint writes the rows to the shared checkpoint folder, so a
    lost executor costs a re-read, not a recomputation of the whole plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only for a side whose row count is checked to be small.

    Beyond ``max_rows`` the side is returned as is and Spark plans a shuffle
    join (adaptive execution may still pick a broadcast from runtime sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for a job's written output.

    ``dealflow.output.dir`` names the root when set; otherwise outputs go under
    the shared checkpoint folder, which every executor can reach.
    """
    root = spark.conf.get("dealflow.output.dir", None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/dealflow-output"
    return root.rstrip("/") + "/" + name

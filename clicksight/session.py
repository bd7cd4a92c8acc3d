"""Session helpers: where jobs keep their outputs and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and checkpoints.

    Uses the cluster's ``spark.checkpoint.dir``; falls back to the SQL
    warehouse, which is shared storage on a cluster as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, keeping any directory already set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark) + "/clicksight-checkpoints"
    sc.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/clicksight-output/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used before a small intermediate is read by several branches of a plan.
    The checkpoint lives in the shared checkpoint folder, so it survives the
    loss of an executor.
    """
    from pyspark.sql import SparkSession

    ensure_checkpoint_dir(SparkSession.getActiveSession() or df.sparkSession)
    return df.checkpoint(eager=True)

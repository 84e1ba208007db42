"""Shared work folders for job outputs and lineage cuts.

Jobs write intermediate tables and stream checkpoints under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage every executor sees),
never under a machine-local temporary folder.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails clearly when none is configured."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/cardlens-{label}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written once as Parquet under the checkpoint root and read back.

    What reads it several times then computes nothing anew, reads only the columns it
    needs, and finds the rows again when executors are lost.
    """
    path = new_work_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)

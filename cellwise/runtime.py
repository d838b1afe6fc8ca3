"""Session-level helpers: where jobs may write intermediate state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    Jobs that cut lineage or keep streaming state write below this folder.
    It must be on storage every executor can reach, so it is never invented
    here: it comes from ``SparkContext.setCheckpointDir`` or from the
    ``spark.checkpoint.dir`` setting.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder shared by all executors"
        )
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/cellwise/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``checkpoint()`` usable: point the context at the configured folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def reliable_checkpoint(spark: SparkSession):
    """A function that writes a DataFrame to the checkpoint folder and reads it back.

    Used to cut lineage in iterative jobs; the data survive the loss of any
    executor because they sit on shared storage, not in executor memory.
    """
    ensure_checkpoint_dir(spark)

    def checkpoint(df):
        return df.checkpoint(eager=True)

    return checkpoint

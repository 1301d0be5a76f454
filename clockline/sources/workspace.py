"""Working folders for jobs that write intermediate or result tables.

They live under the session's checkpoint directory (spark.checkpoint.dir),
which on a cluster names storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; raises if none is configured."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("no checkpoint directory: set spark.checkpoint.dir to storage shared by the cluster")
    return root.rstrip("/")


def raise_unless_missing(error: AnalysisException) -> None:
    """Raise `error` again unless it says that a path does not exist (yet)."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint directory (created by the first write)."""
    return f"{checkpoint_root(spark)}/clockline/{name}-{uuid.uuid4().hex}"

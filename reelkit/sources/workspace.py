"""Shared work folders for jobs that write tables, models or stream progress.

Jobs that must store something (a model, an id map, a quarantine table, stream
checkpoints) write under the cluster's shared checkpoint folder, taken from the
session setting ``spark.checkpoint.dir``. That folder is visible to every
executor, so a lost executor never takes written output with it. Only when the
setting is missing and Spark runs in local mode does this module create a
private folder and register it as the checkpoint folder; on a cluster a missing
setting is an error, because a machine-local folder would not survive the loss
of that machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, creating one in local mode."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None) or spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a unique child folder; its parent is the shared root.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="reelkit-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/reelkit/{name}-{uuid.uuid4().hex[:12]}"

"""The shared folder where jobs store tables and checkpoints.

Jobs write intermediate tables and checkpoints below ``spark.checkpoint.dir``,
a folder every executor can reach, so a lost executor never takes stored data
with it. On a cluster the setting must be present; in local mode an unset
setting is replaced by a new temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wickline-checkpoints-"))
    return sc.getCheckpointDir()

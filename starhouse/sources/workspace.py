"""Where jobs write their tables and checkpoints.

Jobs that write (warehouse loads, merges, exports, stream sinks) take an output root as a
parameter. When a job is started without one, it writes under the session's shared
checkpoint folder (``spark.checkpoint.dir``), or else under its warehouse folder: places
that every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up when missing."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    sc.setCheckpointDir(f"{warehouse}/checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/starhouse/{name}/{uuid.uuid4().hex}"

"""Where jobs put the tables they write when the caller names no location.

Jobs keep intermediate and stored tables in the shared folder that the
session names in ``spark.checkpoint.dir`` (the same place Spark's reliable
``checkpoint()`` writes to), so every executor can read them. A session on one
machine may name none: the library then picks a folder under
``spark.sql.warehouse.dir`` and registers it as the checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-written tables."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/matchday-checkpoints"
    sc.setCheckpointDir(base)
    return base


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder inside the shared folder."""
    return f"{shared_dir(spark)}/matchday/{label}-{uuid.uuid4().hex[:12]}"

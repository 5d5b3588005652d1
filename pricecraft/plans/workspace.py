"""Where jobs write their tables, models and stream progress.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``, the same folder Spark uses to cut lineage, so every
executor and a restarted driver see them. Only a local session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared output folder of this session.

    Read from ``spark.checkpoint.dir``. A local-mode session without it gets
    a new temporary folder, set as its checkpoint folder; a cluster session without
    it is an error, since a machine-local folder is not visible to executors.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricecraft-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/pricecraft/{job}-{uuid.uuid4().hex[:12]}"

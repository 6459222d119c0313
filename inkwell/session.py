"""Session-level helpers: shared work folder and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.  Only a
    local-mode session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before running jobs")
        root = tempfile.mkdtemp(prefix="inkwell-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return str(root).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work root (not created yet)."""
    return f"{work_root(spark)}/inkwell/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage.

    A lost executor then recomputes from the checkpoint files instead of from
    the raw input.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)

"""Where jobs put their intermediate and output tables.

On a cluster every executor must see the same folder, so the work root is the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
fresh folder of its own, which is then also registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors before running jobs"
        )
    root = tempfile.mkdtemp(prefix="contrail-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root; each call gets its own."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"

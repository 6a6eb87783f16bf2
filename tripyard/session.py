"""Where jobs keep the tables and checkpoints they write.

Jobs never pick a machine-local folder: they write under the shared folder
that the cluster names in ``spark.checkpoint.dir``. Set that before running
jobs that write tables or streams.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    """Return the shared storage root named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder so jobs can "
            "write their tables and checkpoints there"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the storage root for one run of one job."""
    return f"{storage_root(spark)}/tripyard/{purpose}/{uuid.uuid4().hex}"

"""Where a run keeps its tables: a fresh folder under the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from vaultline.storage import TableStore

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_store(spark: SparkSession, label: str) -> TableStore:
    """A table store in a new, uniquely named folder for one run of ``label``."""
    return TableStore(spark, f"{checkpoint_root(spark)}/vaultline/{label}-{uuid.uuid4().hex[:12]}")

"""Shared steps: number rows, keep intermediate tables in the shared folder, drop decided rows.

``numbered`` marks each row by its place in the table, so that repeated rows
and rows without an id still count one by one. The marks are the same each
time a *stored* table is read, also when executors came or went in between;
store a computed DataFrame before passing it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.workspace import checkpoint_root

ROW = "__row"
AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_ONCE = 2000
SPLITS = "spark.sql.files.minPartitionNum"
LEAVES = "spark.sql.leafNodeDefaultParallelism"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder that all executors reach, and read it back: later steps start there."""
    path = f"{checkpoint_root(df.sparkSession)}/vaultline/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_splits(spark: SparkSession) -> None:
    """Fix how the session splits files: row numbers follow the splits, which else follow the cores there at each read."""
    if spark.conf.get(SPLITS, None) is None:
        spark.conf.set(SPLITS, spark.conf.get(LEAVES, None) or str(spark.sparkContext.defaultParallelism))


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a unique row number in ``__row``."""
    keep_splits(df.sparkSession)
    return df.withColumn(ROW, F.monotonically_increasing_id())


def without_rows(df: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of a stored table whose number isn't in ``dropped``; its columns stay as they are, whatever their names."""
    keep_splits(df.sparkSession)
    rows = df.select(F.struct("*").alias("kept"), F.monotonically_increasing_id().alias(ROW))
    return rows.join(dropped.select(ROW), ROW, "left_anti").select("kept.*")


def as_bytes(text: str) -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of texts. They can be long, so the session's Python workers take TEXTS_AT_ONCE rows at a time at most."""
    if not 0 < int(spark.conf.get(AT_ONCE)) <= TEXTS_AT_ONCE:
        spark.conf.set(AT_ONCE, TEXTS_AT_ONCE)
    return spark.read.parquet(f"{folder}/{name}.parquet")

"""Session settings sized to the data a job reads.

Shuffle partitions are sized so each holds about ``target_partition_bytes``
of shuffled data, and file splits so each scan task reads about the same.
Adaptive execution then coalesces small partitions and splits skewed join
partitions at run time, so the static numbers only need to be in the right
range.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1 << 20


def sized_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Spark settings for a job that reads about ``input_bytes`` on ``total_cores`` cores."""
    partitions = max(total_cores * 2, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 512 * MB)),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.mergeSchema": "false",
    }


def apply(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Set runtime SQL settings on an existing session."""
    for k, v in conf.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, app: str = "vaultline") -> SparkSession:
    """A local session for development and tests: UI off, few shuffle partitions."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in sized_conf(0, cores).items():
        builder = builder.config(k, v)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    return builder.getOrCreate()

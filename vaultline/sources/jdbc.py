"""Read a relational table over JDBC, in parallel slices, with native column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    partition_column: str | None = None,
    num_partitions: int = 1,
    driver: str | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read the whole ``table``; credentials come from the caller and are never stored.

    With a numeric ``partition_column`` and ``num_partitions`` > 1 the read is
    split into that many range slices between the column's minimum and
    maximum, each read by its own task. The bounds are fetched with one small
    aggregate query pushed to the database.
    """
    base = {"url": url, "fetchsize": str(fetch_size)}
    if user is not None:
        base["user"] = user
    if password is not None:
        base["password"] = password
    if driver is not None:
        base["driver"] = driver

    def reader():
        r = spark.read.format("jdbc")
        for k, v in base.items():
            r = r.option(k, v)
        return r

    if partition_column and num_partitions > 1:
        bounds = (
            reader()
            .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
            .load()
            .first()
        )
        lo, hi = bounds[0], bounds[1]
        if lo is not None and hi is not None and hi > lo:
            return (
                reader()
                .option("dbtable", table)
                .option("partitionColumn", partition_column)
                .option("lowerBound", str(lo))
                .option("upperBound", str(int(hi) + 1))
                .option("numPartitions", str(num_partitions))
                .load()
            )
    return reader().option("dbtable", table).load()

"""Take the sources that a config file lists from landing to silver: a new source is a new entry, not new code."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.plans.pipeline import BRONZE, SILVER, bronze_to_silver, land_table, quarantine_name, row_counts
from vaultline.sources.jdbc import read_jdbc_table
from vaultline.sources.landing import read_csv_landing, read_landed_table, to_bronze
from vaultline.spec import SourceSpec, SpecError, enabled, parse_specs
from vaultline.storage import TableStore


def bronze_rows(spark: SparkSession, spec: SourceSpec, landing: str, database: Mapping[str, str]) -> DataFrame:
    """A source's rows with their lineage, read by its format: files below ``landing``, or a database table.

    CSV text may hold line breaks, so a task reads a whole file; an entry with
    ``"multiline": false`` lets Spark split large files that have none.
    """
    if spec.format == "jdbc":
        if "url" not in database:
            raise SpecError(f"{spec.name}: a database source needs the database's address")
        slices = {"partition_column": spec.jdbc.partition_column, "num_partitions": spec.jdbc.num_partitions}
        rows = read_jdbc_table(spark, table=spec.jdbc.table, **slices, **database)
        return land_table(rows, spec, dt.datetime.now(dt.timezone.utc))
    path = f"{landing}/{spec.path or spec.name}"
    if spec.format == "landed":
        return to_bronze(read_landed_table(spark, path), spec)
    whole = "true" if spec.extra.get("multiline", True) else "false"
    return to_bronze(read_csv_landing(spark, path, multiLine=whole), spec)


def ingest(
    spark: SparkSession, config: str, landing: str, tables: str, database: Mapping[str, str] | None = None
) -> DataFrame:
    """Load every enabled source of ``config`` into bronze, silver and its quarantine below ``tables``.

    A full source's path holds its current extract, which replaces bronze; an
    incremental source's rows are appended each time. Silver then gets one valid
    row per key, and rejected rows go to ``<name>_quarantine`` with their reason.
    All sources are opened before the first table is written, so a bad entry
    changes nothing. Returns layer, name and rows of the tables.
    """
    text = spark.read.text(config, wholetext=True).first()[0]
    store, now = TableStore(spark, tables), dt.datetime.now(dt.timezone.utc)
    sources = [(spec, bronze_rows(spark, spec, landing, database or {})) for spec in enabled(parse_specs(text))]
    for spec, rows in sources:
        (store.append if spec.is_incremental else store.replace)(rows, BRONZE, spec.name)
        bronze_to_silver(store, spec, now)
    written = [(BRONZE, s.name) for s, _ in sources]
    written += [(SILVER, name) for s, _ in sources for name in (s.name, quarantine_name(s.name))]
    return row_counts(store, written).orderBy(F.col("layer"), F.col("table_name"))

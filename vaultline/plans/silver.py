"""Bronze to silver: clean, type, validate, keep the newest valid row per key.

``prepare`` turns bronze rows into a silver batch (one valid row per key) and
the rejected rows. Upserting the batches of deliveries one after another in
landing order leaves, per key, the valid row of the newest delivery; since
the upsert never deletes, the same state comes from one batch over all
deliveries at once. ``silver_state`` builds that state directly, which lets a
backfill or a report read many deliveries in one shuffle instead of one
table rewrite per delivery.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from vaultline.operators.cleansing import REJECT_REASON, clean, may_enter, split_valid
from vaultline.operators.keys import latest_per_key
from vaultline.plans.marts import run_time
from vaultline.sources.landing import latest_delivery, to_bronze
from vaultline.spec import SourceSpec

SILVER_UPDATED_TS = "_silver_updated_ts"


@dataclass
class SilverBatch:
    valid: DataFrame      # one row per key, newest delivery first
    rejected: DataFrame   # every rejected row, repeats kept, with _reject_reason


def prepare(bronze: DataFrame, spec: SourceSpec) -> SilverBatch:
    """Clean and type bronze rows, then split them and keep the newest valid row per key."""
    cleaned = clean(bronze, spec)
    good, bad = split_valid(cleaned, spec)
    return SilverBatch(latest_per_key(good, spec.primary_key), bad)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` on the executors while several steps read them, so that they are computed once."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def stamp(df: DataFrame, run_ts: dt.datetime | None) -> DataFrame:
    return df.withColumn(SILVER_UPDATED_TS, run_time(run_ts))


def silver_state(landed: DataFrame, spec: SourceSpec, run_ts: dt.datetime | None = None) -> DataFrame:
    """The silver table after every delivery in ``landed`` has been upserted in landing order."""
    return stamp(prepare(to_bronze(landed, spec), spec).valid, run_ts)


def latest_run_bronze(landed: DataFrame, spec: SourceSpec) -> DataFrame:
    """What the newest silver run reads: the newest delivery of a full feed, everything for an incremental one."""
    rows = landed if spec.is_incremental else latest_delivery(landed)
    return to_bronze(rows, spec)


def quarantine_state(landed: DataFrame, spec: SourceSpec) -> DataFrame:
    """The quarantine after the newest run: that run's rejected rows, not de-duplicated."""
    return prepare(latest_run_bronze(landed, spec), spec).rejected


def summarize_run(bronze_rows: DataFrame, spec: SourceSpec) -> DataFrame:
    """One summary row for a silver run over ``bronze_rows``: rows read, distinct valid keys, rows rejected.

    Rows are first grouped by key (valid rows) or collapsed (rejected rows),
    combining map-side, and the keys are then counted; no row is expanded
    for the distinct count.
    """
    cleaned = clean(bronze_rows, spec)
    ok = may_enter(spec)
    keys = spec.primary_key
    key_col = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
    per_key = cleaned.groupBy(F.when(ok, key_col).alias("_key")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~ok).alias("bad")
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.count("_key").alias("silver_rows"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("bigint").alias("quarantined"),
    ).select(F.lit(spec.name).alias("source"), "bronze_rows", "silver_rows", "quarantined")


def run_summary(landed: DataFrame, spec: SourceSpec) -> DataFrame:
    """Summary of the newest silver run over the deliveries in ``landed``."""
    return summarize_run(latest_run_bronze(landed, spec), spec)


__all__ = [
    "REJECT_REASON", "SILVER_UPDATED_TS", "SilverBatch", "held", "prepare", "stamp", "silver_state",
    "latest_run_bronze", "quarantine_state", "run_summary", "summarize_run",
]

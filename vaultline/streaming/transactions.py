"""Transaction deliveries as a stream: bronze appends, silver upserts, and a self-correcting daily mart.

The stream reads a landing folder where every delivery arrives as new files
holding landed rows (feed text plus ``file_name`` and ``landed_at``).
Structured Streaming's checkpoint records which files each micro-batch took,
so a restarted query resumes with the first file it had not committed.
Every write in ``foreachBatch`` is idempotent for its batch id, so a batch
replayed after a crash changes nothing:

* bronze and quarantine appends are tagged with the batch id and skipped if
  that batch's commit already exists;
* the silver upsert keeps, per key, the row with the newest ``landed_at``
  across the table and the batch, which gives the same table however often
  or in whatever order batches are applied;
* the daily mart recomputes only the days the batch touched (the days of its
  rows and of the rows they replaced) from silver and swaps those groups in,
  so a resent transaction moves from its old status to the new one and a
  late row updates its own day.
"""

from __future__ import annotations

import datetime as dt
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vaultline.operators.keys import newest_wins_merge
from vaultline.plans import marts
from vaultline.plans.incremental import merge_partitions, month_of, partition_of, rows_with_keys
from vaultline.plans.silver import SilverBatch, held, prepare, stamp
from vaultline.sources.landing import to_bronze
from vaultline.spec import TRANSACTIONS, SourceSpec
from vaultline.storage import TableStore

BRONZE, SILVER, GOLD, META = "bronze", "silver", "gold", "_meta"
CHANGED_DAYS = "changed_days"


def read_landing_stream(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int = 64
) -> DataFrame:
    """Stream the landed rows of every new file under ``folder`` (Parquet, any partition layout).

    Only the columns of ``schema`` are kept; folder-name partition columns
    of the landing layout are not feed data.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)
    return stream.select(*schema.fieldNames())


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; a micro-batch is held while ``handler`` works on it, so its files are read once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with held(batch):
            handler(batch, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _batch_token(batch_id: int) -> str:
    return f"batch{batch_id:09d}"


def bronze_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    store: TableStore,
    checkpoint: str,
    spec: SourceSpec = TRANSACTIONS,
    max_files_per_trigger: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each delivery's rows to bronze exactly once, with lineage; new columns widen the table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append_once(to_bronze(batch, spec), BRONZE, spec.name, _batch_token(batch_id))

    return _run(read_landing_stream(spark, folder, schema, max_files_per_trigger), handle, checkpoint, available_now)


def upsert_micro_batch(
    store: TableStore, batch: DataFrame, batch_id: int, spec: SourceSpec, run_ts: dt.datetime | None
) -> None:
    """Clean one micro-batch, merge its valid rows into silver, append its rejects once.

    A feed with a time partition rewrites only the partitions the batch touches.
    """
    prepared = prepare(to_bronze(batch, spec), spec)
    with held(prepared.valid):
        upsert_prepared(store, prepared, batch_id, spec, run_ts)


def upsert_prepared(
    store: TableStore,
    prepared: SilverBatch,
    batch_id: int,
    spec: SourceSpec,
    run_ts: dt.datetime | None,
    replaced: DataFrame | None = None,
) -> None:
    """Merge a micro-batch's valid rows, one per key, into silver and append its rejects once.

    ``replaced`` holds the keys and times of the silver rows with these keys, if they are known.
    """
    valid = stamp(prepared.valid, run_ts)
    partition = partition_of(spec)
    if partition is not None:
        merge_partitions(
            store, SILVER, spec.name, valid, spec.primary_key, partition, newest_wins_merge, spec.partition_stable, replaced
        )
    else:
        current = store.read_or_none(SILVER, spec.name)
        store.replace(newest_wins_merge(current, valid, spec.primary_key), SILVER, spec.name)
    store.append_once(prepared.rejected, SILVER, f"{spec.name}_quarantine", _batch_token(batch_id))


def silver_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    store: TableStore,
    checkpoint: str,
    spec: SourceSpec = TRANSACTIONS,
    max_files_per_trigger: int = 64,
    available_now: bool = True,
    run_ts: dt.datetime | None = None,
) -> StreamingQuery:
    """Keep silver current from the stream: upsert each micro-batch, quarantine its rejects once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_micro_batch(store, batch, batch_id, spec, run_ts)

    return _run(read_landing_stream(spark, folder, schema, max_files_per_trigger), handle, checkpoint, available_now)


def affected_days(replaced: DataFrame | None, batch_valid: DataFrame) -> DataFrame:
    """Days whose mart groups a micro-batch can change: its rows' days and the days of rows it may replace."""
    days = batch_valid.select(F.to_date("txn_ts").alias("txn_date"))
    if replaced is not None:
        days = days.unionByName(replaced.select(F.to_date("txn_ts").alias("txn_date")))
    return days.distinct()


def refresh_daily(
    store: TableStore, days: DataFrame, silver: DataFrame, run_ts: dt.datetime | None
) -> None:
    """Replace the mart's groups for ``days`` with groups recomputed from silver; other days stay."""
    fresh = marts.daily_transactions(silver.join(days, F.to_date("txn_ts") == days["txn_date"], "left_semi"), run_ts)
    current = store.read_or_none(GOLD, "daily_transactions")
    if current is None:
        store.replace(fresh, GOLD, "daily_transactions")
        return
    kept = current.join(days, "txn_date", "left_anti")
    store.replace(kept.unionByName(fresh), GOLD, "daily_transactions")


def daily_micro_batch(
    store: TableStore, batch: DataFrame, batch_id: int, spec: SourceSpec, run_ts: dt.datetime | None
) -> None:
    """Merge one micro-batch into silver and recompute the mart's days that it changes.

    The days are stored before the merge: a batch replayed after a stop no
    longer finds in silver the rows that it replaced.
    """
    token = _batch_token(batch_id)
    prepared = prepare(to_bronze(batch, spec), spec)
    with ExitStack() as stack:
        valid = stack.enter_context(held(prepared.valid))
        current, replaced = store.read_or_none(SILVER, spec.name), None
        if current is not None:
            keys = spec.primary_key
            times = current.select(*dict.fromkeys([*keys, "txn_ts", spec.time_partition or "txn_ts"]))
            replaced = stack.enter_context(held(rows_with_keys(times, valid, keys)))
        store.append_once(affected_days(replaced, valid), META, CHANGED_DAYS, token)
        upsert_prepared(store, prepared, batch_id, spec, run_ts, replaced)
    days = store.spark.read.parquet(store.commit_path(META, CHANGED_DAYS, token))
    silver = None
    if spec.time_partition:
        months = [r["month"] for r in days.select(month_of("txn_date").alias("month")).distinct().collect()]
        silver = store.read_partitions(SILVER, spec.name, months)
    refresh_daily(store, days, store.read(SILVER, spec.name) if silver is None else silver, run_ts)


def daily_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    store: TableStore,
    checkpoint: str,
    spec: SourceSpec = TRANSACTIONS,
    max_files_per_trigger: int = 64,
    available_now: bool = True,
    run_ts: dt.datetime | None = None,
) -> StreamingQuery:
    """Maintain silver and the daily mart from the stream, correcting days when rows are resent or late."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        daily_micro_batch(store, batch, batch_id, spec, run_ts)

    return _run(read_landing_stream(spark, folder, schema, max_files_per_trigger), handle, checkpoint, available_now)

"""Ordered, resumable loads of an incremental feed's deliveries.

``replay_deliveries`` applies pending deliveries in ``landed_at`` order and
records each applied delivery in a durable log, so a stopped load resumes at
the first delivery the log does not hold and never applies one twice. Each
step commits silver, the step's quarantine rows and its log entries; a step
holds ``deliveries_per_step`` consecutive deliveries, applied exactly as one
after another (within a step the newest delivery wins per key), so the
state is the same for any step size and a smaller step only adds commits.

``watermark_load`` applies deliveries behind a high-water mark: a valid row
older than the mark minus a look-back is skipped. The mark before a delivery
is the greatest ``txn_ts`` applied so far, a running maximum over the
deliveries in landing order, so a backlog is loaded in one pass: a window
over one row per delivery (not per row) gives every delivery its mark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.operators.cleansing import clean, may_enter, split_valid
from vaultline.operators.keys import latest_per_key, upsert
from vaultline.plans.incremental import merge_partitions, partition_of
from vaultline.plans.silver import held, prepare, stamp
from vaultline.sources.landing import DELIVERY, FILE_NAME, INGEST_TS, LANDED_AT, SOURCE_FILE, deliveries, to_bronze
from vaultline.spec import SourceSpec
from vaultline.storage import TableStore

SILVER, META = "silver", "_meta"
APPLIED_LOG = "applied_deliveries"
MARK_LOG = "watermarks"


def _upsert(store: TableStore, batch: DataFrame, spec: SourceSpec) -> None:
    """Replace matched keys whole and insert new ones; a time-partitioned feed rewrites only touched months."""
    partition = partition_of(spec)
    if partition is not None:
        merge_partitions(store, SILVER, spec.name, batch, spec.primary_key, partition, upsert, spec.partition_stable)
    else:
        store.replace(upsert(store.read_or_none(SILVER, spec.name), batch, spec.primary_key), SILVER, spec.name)


def pending_deliveries(store: TableStore, landed: DataFrame, log_name: str) -> list[tuple[str, dt.datetime]]:
    """Deliveries not yet in the log, in landing order.

    This is the list of files, one row per delivery, so it is collected to
    plan the steps; rows themselves stay in Spark.
    """
    todo = deliveries(landed).select(*DELIVERY)
    applied = store.read_or_none(META, log_name)
    if applied is not None:
        todo = todo.join(applied.select(*DELIVERY), list(DELIVERY), "left_anti")
    return [(r[FILE_NAME], r[LANDED_AT]) for r in todo.orderBy(LANDED_AT, FILE_NAME).collect()]


def replay_deliveries(
    store: TableStore,
    landed: DataFrame,
    spec: SourceSpec,
    deliveries_per_step: int = 1,
    run_ts: dt.datetime | None = None,
    max_steps: int | None = None,
) -> int:
    """Apply pending deliveries in landing order; returns the number of steps committed.

    ``max_steps`` stops early, as a stopped load would; calling again resumes.
    """
    spark = landed.sparkSession
    pending = pending_deliveries(store, landed, APPLIED_LOG)
    steps = [pending[i : i + deliveries_per_step] for i in range(0, len(pending), deliveries_per_step)]
    quarantine = f"{spec.name}_quarantine"
    stopped = store.read_or_none(SILVER, quarantine)
    for step in steps[:max_steps]:
        keys = spark.createDataFrame(step, "file_name string, landed_at timestamp_ntz")
        first, last = (F.lit(str(at)).cast("timestamp_ntz") for at in (step[0][1], step[-1][1]))
        rows = landed.where(F.col(LANDED_AT).between(first, last))  # lets the scan skip other deliveries
        with held(rows.join(F.broadcast(keys), list(DELIVERY), "left_semi")) as rows:
            batch = prepare(to_bronze(rows, spec), spec)
            rejected = batch.rejected
            if stopped is not None:
                # A load that stopped inside a step has stored the rejects of that step's deliveries.
                known = stopped.select(SOURCE_FILE, INGEST_TS).distinct()
                rejected = rejected.join(known, [SOURCE_FILE, INGEST_TS], "left_anti").select(rejected.columns)
                stopped = None
            store.append(rejected, SILVER, quarantine)
            with held(batch.valid):
                _upsert(store, stamp(batch.valid, run_ts), spec)
        # The log entry is the step's commit point: written last, read first.
        store.append(keys.withColumn("applied_at", F.lit(run_ts).cast("timestamp")), META, APPLIED_LOG)
    return len(steps[:max_steps])


def delivery_marks(valid: DataFrame, prior_mark: dt.datetime | None = None) -> DataFrame:
    """Per delivery, the high-water mark before it: the greatest valid ``txn_ts`` of all earlier deliveries."""
    per_delivery = valid.groupBy(*DELIVERY).agg(F.max("txn_ts").alias("delivery_max"))
    earlier = Window.orderBy(F.col(LANDED_AT), F.col(FILE_NAME)).rowsBetween(Window.unboundedPreceding, -1)
    mark = F.max("delivery_max").over(earlier)
    if prior_mark is not None:
        mark = F.greatest(mark, F.lit(prior_mark).cast("timestamp"))
    return per_delivery.select(*DELIVERY, mark.alias("mark"))


def watermark_load(
    store: TableStore,
    landed: DataFrame,
    spec: SourceSpec,
    lookback: dt.timedelta,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Upsert only rows at or after (mark minus ``lookback``); returns per-delivery marks and skipped counts.

    The marks and skip counts are stored with the applied deliveries; the
    next load starts from the greatest stored mark.
    """
    prior = store.read_or_none(META, MARK_LOG)
    prior_mark = None
    if prior is not None:
        landed = landed.join(prior.select(*DELIVERY), list(DELIVERY), "left_anti")
        prior_mark = prior.agg(F.max("new_mark")).first()[0]
    cleaned = clean(to_bronze(landed, spec), spec).withColumns(
        {FILE_NAME: F.col("_source_file"), LANDED_AT: F.col("_ingest_ts")}
    )
    valid, rejected = split_valid(cleaned, spec)
    # Deliveries without a valid row are logged too, so that no later load reads them again.
    timed = cleaned.withColumn("txn_ts", F.when(may_enter(spec), F.col("txn_ts")))
    marks = delivery_marks(timed, prior_mark)
    seconds = int(lookback.total_seconds())
    floor = F.col("mark") - F.make_dt_interval(secs=F.lit(seconds))
    judged = valid.join(F.broadcast(marks), list(DELIVERY), "left").withColumn(
        "_late", F.coalesce(F.col("txn_ts") < floor, F.lit(False))
    )
    accepted = judged.where(~F.col("_late")).drop("_late", "mark", FILE_NAME, LANDED_AT)
    batch = stamp(latest_per_key(accepted, spec.primary_key), run_ts)
    _upsert(store, batch, spec)
    store.append(rejected.drop(FILE_NAME, LANDED_AT), SILVER, f"{spec.name}_quarantine")
    report = (
        judged.groupBy(*DELIVERY)
        .agg(F.count_if(F.col("_late")).alias("skipped_late_rows"), F.max("txn_ts").alias("delivery_max"))
        .join(F.broadcast(marks), list(DELIVERY), "right")
        .select(
            *DELIVERY,
            "mark",
            F.greatest(F.col("mark"), F.col("delivery_max")).alias("new_mark"),
            F.coalesce("skipped_late_rows", F.lit(0)).cast("bigint").alias("skipped_late_rows"),
        )
    )
    store.append(report, META, MARK_LOG)
    return store.read(META, MARK_LOG)

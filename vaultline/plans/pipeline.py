"""The batch: land deliveries in bronze, upsert silver, rebuild gold, run the quality gate.

A run takes a set of *pending deliveries* per feed (landed frames, see
``vaultline.sources.landing``) and leaves every table as if the deliveries
had been applied one by one in ``landed_at`` order:

* each pending delivery of a full-load feed replaces its bronze table in
  turn, so bronze ends with the newest; bronze of an incremental feed gets
  every delivery appended in one commit;
* silver upserts one batch holding, per key, the valid row of the newest
  delivery; an incremental feed's silver run reads all of bronze;
* each quarantine holds the rejects of the newest silver run;
* gold marts are rebuilt whole from silver with one run time;
* the six checks are written to ``quality.dq_report`` before the gate
  raises on failure.

Applying a backlog of deliveries as one batch rewrites each silver table once
instead of once per delivery. A full-load feed records the newest extract
silver has applied (in ``_meta``), and later runs read only newer extracts;
with none, its bronze, silver and quarantine stay as they are. Every write is a new commit in the
``TableStore``, so a run stopped midway leaves each table at its previous
complete version and a rerun from the top converges to the same state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators.cleansing import clean, split_valid
from vaultline.operators.keys import upsert
from vaultline.plans import marts, quality
from vaultline.plans.incremental import partition_of, upsert_history
from vaultline.plans.silver import held, prepare, stamp, summarize_run
from vaultline.sources.landing import (
    DELIVERY,
    FILE_NAME,
    INGEST_TS,
    LANDED_AT,
    SOURCE_FILE,
    latest_delivery,
    to_bronze,
)
from vaultline.spec import FILE_FEEDS, SourceSpec, SpecError
from vaultline.storage import TableStore

BRONZE, SILVER, GOLD, QUALITY, META = "bronze", "silver", "gold", "quality", "_meta"
MARTS = ("customer_360", "daily_transactions", "loan_portfolio_risk")
LINEAGE_COLUMNS = f"{SOURCE_FILE} string, {INGEST_TS} timestamp_ntz"


def quarantine_name(name: str) -> str:
    return f"{name}_quarantine"


@dataclass
class RunLog:
    """What a run wrote: (layer, table) in write order."""

    written: list[tuple[str, str]] = field(default_factory=list)

    def add(self, layer: str, name: str) -> None:
        if (layer, name) not in self.written:
            self.written.append((layer, name))


class Batch:
    """One run of the batch over a table store."""

    def __init__(
        self,
        spark: SparkSession,
        store: TableStore,
        specs: Sequence[SourceSpec] = FILE_FEEDS,
        run_ts: dt.datetime | None = None,
        reapply: bool = False,
    ):
        """With ``reapply``, full feeds apply every extract again, also those that silver holds."""
        self.spark = spark
        self.reapply = reapply
        self.store = store
        self.specs = [s for s in specs if s.enabled]
        self.run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
        self.log = RunLog()
        self._pending: dict[str, DataFrame | None] = {}
        for s in self.specs:
            s.validate()

    # -- what a full-extract feed still has to apply ------------------------------------------
    def applied_marker(self, spec: SourceSpec) -> str:
        return f"applied_{spec.name}"

    def pending(self, spec: SourceSpec, rows: DataFrame) -> DataFrame | None:
        """Extracts of a full feed newer than the newest one silver has applied; None if there are none.

        The newest extract wins every key it holds and the upsert never
        deletes, so extracts already applied need not be read again. Decided
        once per run. Incremental feeds always take every delivery.
        """
        if spec.is_incremental:
            return rows
        if spec.name not in self._pending:
            applied = self.store.read_or_none(META, self.applied_marker(spec))
            todo = rows
            if applied is not None and not self.reapply:
                through = applied.agg(F.max(LANDED_AT)).scalar()
                todo = rows.where(through.isNull() | (F.col(LANDED_AT) > through))  # null: only empty feeds so far
            self._pending[spec.name] = todo if todo.select(LANDED_AT).limit(1).count() else None
        return self._pending[spec.name]

    def mark_applied(self, spec: SourceSpec, rows: DataFrame) -> None:
        through = rows.agg(F.max(LANDED_AT).alias(LANDED_AT))
        self.store.append(through, META, self.applied_marker(spec))

    # -- bronze ----------------------------------------------------------------------------
    def bronze(self, landed: Mapping[str, DataFrame]) -> DataFrame:
        """Land every pending delivery; one report row for each with the rows that its files hold."""
        reports = []
        for spec in self.specs:
            if spec.name not in landed:
                continue
            rows = landed[spec.name]
            todo = self.pending(spec, rows)
            written = []
            if spec.is_incremental:
                written = [self.store.append(to_bronze(rows, spec), BRONZE, spec.name)]
            elif todo is not None:
                # One row per extract, of which a run has a few at most.
                for (at,) in todo.select(LANDED_AT).distinct().orderBy(LANDED_AT).collect():
                    extract = todo.where(F.col(LANDED_AT) == F.lit(str(at)).cast("timestamp_ntz"))
                    written.append(self.store.replace(to_bronze(extract, spec), BRONZE, spec.name))
            elif not self.store.exists(BRONZE, spec.name):
                written = [self.store.replace(to_bronze(rows, spec), BRONZE, spec.name)]  # an empty feed still has its table
            self.log.add(BRONZE, spec.name)
            if written:
                landed_rows = self.spark.read.schema(LINEAGE_COLUMNS).parquet(*written)
                reports.append(
                    landed_rows.groupBy(F.col(SOURCE_FILE).alias(FILE_NAME), F.col(INGEST_TS).alias(LANDED_AT))
                    .agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.lit(spec.name).alias("source"), *DELIVERY, F.lit(spec.load_type).alias("load_type"), "rows")
                )
        return _union(reports, "source string, file_name string, landed_at timestamp_ntz, load_type string, rows bigint")

    # -- silver ----------------------------------------------------------------------------
    def silver_input(self, spec: SourceSpec, todo: DataFrame) -> DataFrame:
        """Bronze rows the silver batch is built from."""
        if spec.is_incremental:
            return self.store.read(BRONZE, spec.name)
        return to_bronze(todo, spec)

    def silver(self, landed: Mapping[str, DataFrame]) -> DataFrame:
        """Upsert each feed's batch into silver and replace its quarantine; one summary row per feed."""
        summaries = []
        for spec in self.specs:
            if spec.name not in landed:
                continue
            todo = self.pending(spec, landed[spec.name])
            if todo is None and not self.store.exists(SILVER, spec.name):
                todo = landed[spec.name]
            if todo is None:
                # Nothing newer than what silver holds: silver and the quarantine stay as they are.
                self.log.add(SILVER, spec.name)
                self.log.add(SILVER, quarantine_name(spec.name))
                summaries.append(summarize_run(to_bronze(latest_delivery(landed[spec.name]), spec), spec))
                continue
            batch_rows = self.silver_input(spec, todo)
            if spec.is_incremental and spec.time_partition in spec.required:
                self.silver_history(spec, batch_rows)
                summaries.append(summarize_run(batch_rows, spec))
                continue
            batch = prepare(batch_rows, spec)
            target = self.store.read_or_none(SILVER, spec.name)
            merged = upsert(target, stamp(batch.valid, self.run_ts), spec.primary_key)
            # A time-partitioned feed is written in monthly partitions, so later
            # incremental loads rewrite only the months they touch.
            self.store.replace(merged, SILVER, spec.name, partition_of(spec))
            self.log.add(SILVER, spec.name)
            # The quarantine keeps the newest run's rejects: all of bronze for an
            # incremental feed, the newest delivery for a full one.
            if spec.is_incremental:
                run_rows, rejects = batch_rows, batch.rejected
            else:
                run_rows = to_bronze(latest_delivery(todo), spec)
                rejects = prepare(run_rows, spec).rejected
            self.store.replace(rejects, SILVER, quarantine_name(spec.name))
            self.log.add(SILVER, quarantine_name(spec.name))
            if not spec.is_incremental:
                self.mark_applied(spec, todo)
            summaries.append(summarize_run(run_rows, spec))
        return _union(summaries, "source string, bronze_rows bigint, silver_rows bigint, quarantined bigint")

    def silver_history(self, spec: SourceSpec, rows: DataFrame) -> None:
        """Upsert all of an incremental feed's bronze ``rows``, cleaned once, into monthly silver and replace its quarantine."""
        with held(clean(rows, spec)) as cleaned:
            good, bad = split_valid(cleaned, spec)
            upsert_history(self.store, SILVER, spec, good, self.run_ts)
            self.log.add(SILVER, spec.name)
            self.store.replace(bad, SILVER, quarantine_name(spec.name))
            self.log.add(SILVER, quarantine_name(spec.name))

    # -- gold ------------------------------------------------------------------------------
    def silver_table(self, name: str) -> DataFrame:
        return self.store.read(SILVER, name)

    def build_mart(self, name: str) -> DataFrame:
        s = self.silver_table
        if name == "customer_360":
            return marts.customer_360(
                s("customers"), s("accounts"), s("transactions"), s("loans"), s("credit_bureau"), self.run_ts
            )
        if name == "daily_transactions":
            return marts.daily_transactions(s("transactions"), self.run_ts)
        if name == "loan_portfolio_risk":
            return marts.loan_portfolio_risk(s("loans"), s("credit_bureau"), self.run_ts)
        raise ValueError(f"unknown mart {name!r}")

    def gold(self, names: Sequence[str] = MARTS) -> DataFrame:
        """Rebuild marts from silver, replacing each whole; one row per mart with its row count."""
        for name in names:
            self.store.replace(self.build_mart(name), GOLD, name)
            self.log.add(GOLD, name)
        return row_counts(self.store, [(GOLD, name) for name in names]).select(F.col("table_name").alias("mart"), "rows")

    # -- quality ---------------------------------------------------------------------------
    def quality_report(self) -> DataFrame:
        s = self.silver_table
        checks = quality.standard_checks(
            s("customers"), s("accounts"), s("transactions"), s("credit_bureau"),
            self.store.read(GOLD, "customer_360"),
        )
        return quality.quality_report(checks)

    def quality_gate(self) -> DataFrame:
        """Write ``quality.dq_report``, then raise ``QualityGateFailed`` if any check failed."""

        def publish(report: DataFrame) -> DataFrame:
            self.store.replace(report, QUALITY, "dq_report")
            self.log.add(QUALITY, "dq_report")
            return self.store.read(QUALITY, "dq_report")

        return quality.enforce(self.quality_report(), publish)

    # -- the whole batch ---------------------------------------------------------------------
    def run(self, landed: Mapping[str, DataFrame]) -> DataFrame:
        """Bronze, silver, gold, checks, strictly in order. Raises after writing the report if a check fails."""
        self.bronze(landed)
        self.silver(landed)
        self.gold()
        self.quality_gate()
        return self.table_counts()

    def table_counts(self) -> DataFrame:
        """Row count of every table this run wrote."""
        return row_counts(self.store, self.log.written)


def row_counts(store: TableStore, tables: Sequence[tuple[str, str]]) -> DataFrame:
    """Layer, name and rows of each table as it is now, counted in one job from file footers."""
    counts = [
        store.read(layer, name).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows")
        for layer, name in tables
    ]
    return _union(counts, "layer string, table_name string, rows bigint")


def _union(frames: list[DataFrame], schema: str) -> DataFrame:
    if not frames:
        return SparkSession.active().createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- database-table feeds -----------------------------------------------------------------

def land_table(table_rows: DataFrame, spec: SourceSpec, run_ts: dt.datetime) -> DataFrame:
    """Bronze rows for a database table: values and types as read, table name as the file."""
    if spec.format != "jdbc" or spec.jdbc is None:
        raise SpecError(f"{spec.name}: not a database-table feed")
    return table_rows.withColumns(
        {
            "_source_file": F.lit(spec.jdbc.table),
            "_source_system": F.lit(spec.source_system),
            "_ingest_ts": marts.run_time(run_ts),
        }
    )


def table_feed_run(
    store: TableStore,
    spec: SourceSpec,
    read_table: Callable[[], DataFrame],
    run_ts: dt.datetime,
) -> DataFrame | None:
    """Full load of a database table into bronze, then upsert into silver and replace its quarantine.

    Returns the silver table, or None when the feed is disabled (nothing is read or written).
    """
    if not spec.enabled:
        return None
    spec.validate()
    store.replace(land_table(read_table(), spec, run_ts), BRONZE, spec.name)
    return bronze_to_silver(store, spec, run_ts)


def bronze_to_silver(store: TableStore, spec: SourceSpec, run_ts: dt.datetime) -> DataFrame:
    """Upsert the valid rows of a source's bronze table into silver and replace its quarantine; returns silver."""
    batch = prepare(store.read(BRONZE, spec.name), spec)
    merged = upsert(store.read_or_none(SILVER, spec.name), stamp(batch.valid, run_ts), spec.primary_key)
    store.replace(merged, SILVER, spec.name, partition_of(spec))
    store.replace(batch.rejected, SILVER, quarantine_name(spec.name))
    return store.read(SILVER, spec.name)

"""Take wrongly sent deliveries of an incremental feed back out of bronze, silver and quarantine.

A key whose silver row came from a withdrawn delivery gets back the newest valid
row that the other deliveries hold, or goes if there is none. Only the months of
these rows are written anew, and their other rows aren't shuffled for it. Bronze comes last: a withdrawal that stops before
finds there all it needs to be done again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.plans.incremental import partition_of
from vaultline.plans.pipeline import BRONZE, META, SILVER, quarantine_name
from vaultline.plans.silver import prepare, stamp
from vaultline.sources.landing import INGEST_TS, SOURCE_FILE
from vaultline.spec import SourceSpec
from vaultline.storage import TableStore

DELIVERY = [SOURCE_FILE, INGEST_TS]
WITHDRAWN = "withdrawn"


def withdraw(store: TableStore, spec: SourceSpec, deliveries: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Withdraw ``deliveries`` (file and landing time, one row each) of a feed that silver keeps by month.

    Returns each key whose silver row they had brought, with that row's landing
    time and status, what became of it ('restored' or 'removed'), and the
    restored row. Withdrawing them again changes nothing and returns no rows.
    """
    keys, month = list(spec.primary_key), partition_of(spec)
    gone, bronze, silver = F.broadcast(deliveries), store.read(BRONZE, spec.name), store.read(SILVER, spec.name)
    stays = bronze.join(gone, DELIVERY, "left_anti")
    lost = silver.join(gone, DELIVERY, "left_semi")
    back = prepare(stays.join(lost.select(*keys), keys, "left_semi"), spec).valid
    old = lost.select(*keys, F.col(INGEST_TS).alias("withdrawn_landed_at"), F.col("status").alias("withdrawn_status"))
    action = F.when(F.col(SOURCE_FILE).isNull(), "removed").otherwise("restored").alias("action")
    rest = [c for c in spec.column_types if c not in keys]
    changed = old.join(back, keys, "left").select(*keys, action, "withdrawn_landed_at", "withdrawn_status", *rest, *DELIVERY, "_source_system")
    store.replace(changed, META, WITHDRAWN)
    changed = store.read(META, WITHDRAWN)

    restored = changed.where("action = 'restored'").select(*spec.column_types, SOURCE_FILE, "_source_system", INGEST_TS)
    months = lost.select(month.alias("m")).union(restored.select(month.alias("m"))).distinct()
    touched = [r["m"] for r in months.collect()]
    if touched:
        current = store.read_partitions(SILVER, spec.name, touched)
        kept = current.join(gone, DELIVERY, "left_anti").select(current.columns)
        store.replace_partitions(stamp(restored, run_ts), SILVER, spec.name, month, touched, kept)
    rejects = store.read(SILVER, quarantine_name(spec.name))
    store.replace(rejects.join(gone, DELIVERY, "left_anti").select(rejects.columns), SILVER, quarantine_name(spec.name))
    store.replace(stays.select(bronze.columns), BRONZE, spec.name)
    return changed.drop("_source_system")

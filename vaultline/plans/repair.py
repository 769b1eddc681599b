"""Recover rejected transactions whose amount or time was only written in another format."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.cleaning import strict_cast
from vaultline.operators.cleansing import clean, split_valid
from vaultline.operators.keys import latest_per_key
from vaultline.plans.incremental import partition_of, upsert_few
from vaultline.plans.pipeline import BRONZE, META, SILVER, quarantine_name
from vaultline.plans.silver import stamp
from vaultline.sources.landing import INGEST_TS
from vaultline.spec import SourceSpec
from vaultline.storage import TableStore

REPAIRED = "_repaired_columns"
REPAIRS = "repairs"
#: '$12.5' and '12,50' are amounts; '31/12/2025 23:59' is a time.
OTHER_AMOUNT = r"^-?[$]?[0-9]+([.,][0-9]{1,2})?\z"
OTHER_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"


def reread(bronze: DataFrame, spec: SourceSpec, amount: str = "amount", time: str = "txn_ts") -> DataFrame:
    """Bronze rows with other formats rewritten to the usual one, and the names of those columns (NULL: none)."""
    usual = {
        time: (OTHER_TIME, F.regexp_replace(time, OTHER_TIME, "$3-$2-$1 $4:00")),
        amount: (OTHER_AMOUNT, F.translate(amount, ",$", ".")),
    }
    other = {c: strict_cast(c, spec.column_types[c]).isNull() & F.col(c).rlike(p) for c, (p, _) in usual.items()}
    names = F.concat_ws(",", *[F.when(found, c) for c, found in other.items()])
    texts = {c: F.when(other[c], text).otherwise(F.col(c)) for c, (_, text) in usual.items()}
    return bronze.withColumns({REPAIRED: F.nullif(names, F.lit("")), **texts})


def repair_rejected(store: TableStore, spec: SourceSpec, run_ts: dt.datetime | None = None) -> DataFrame:
    """Upsert repaired rows of bronze into silver and leave only the others in the quarantine.

    Per key the newest delivery wins, and at a tie a row that needed no repair.
    Repaired rows are few, so they are stored first and the rest of silver isn't shuffled.
    Returns the silver rows that were repaired.
    """
    keys, silver = list(spec.primary_key), store.read(SILVER, spec.name)
    valid, rejected = split_valid(clean(reread(store.read(BRONZE, spec.name), spec), spec), spec)
    store.replace(latest_per_key(valid.where(F.col(REPAIRED).isNotNull()), keys), META, REPAIRS)
    repaired = store.read(META, REPAIRS)
    # Rows rank by landing time, then by whether they needed no repair.
    sound = F.col(REPAIRED).isNull() if REPAIRED in silver.columns else F.lit(True)
    theirs = silver.select(*keys, F.struct(INGEST_TS, sound.alias("sound")).alias("theirs"))
    mine = repaired.select(*keys, F.struct(INGEST_TS, F.lit(False).alias("sound")).alias("mine"))
    beaten = theirs.join(mine, keys).where("theirs > mine").select(*keys)
    store.replace(repaired.join(beaten, keys, "left_anti"), META, REPAIRS)
    upsert_few(store, SILVER, spec.name, stamp(store.read(META, REPAIRS), run_ts), keys, partition_of(spec))
    store.drop(META, REPAIRS)
    store.replace(rejected.drop(REPAIRED), SILVER, quarantine_name(spec.name))
    now = store.read(SILVER, spec.name).where(F.col(REPAIRED).isNotNull())
    return now.select(*spec.column_types, F.col(REPAIRED).alias("repaired_columns"))

"""Erase customers, and all that hangs on them, from every stored table.

A row belongs to an erased customer if it names the customer, or one of their
accounts or loans. Which accounts and loans those are is read from silver and
stored before the first row goes: an erasure that stops midway finds them there
when it is started again, although silver may have lost them by then. Tables
lose their rows by anti-joins, and only months that hold such rows are written
anew, by the tasks that read them unless very many ids are erased at once.
Earlier versions of the tables are deleted as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.plans.incremental import FEW_ROWS, partition_of
from vaultline.plans.pipeline import BRONZE, GOLD, META, SILVER, quarantine_name, row_counts
from vaultline.spec import FILE_FEEDS
from vaultline.storage import TableStore

KEYS, BEFORE = "erasure_keys", "erasure_rows_before"
#: Columns that tie a row to a customer.
ID_COLUMNS = ("customer_id", "account_id", "loan_id")
TABLES = (
    *[(layer, name) for s in FILE_FEEDS for layer, name in ((BRONZE, s.name), (SILVER, s.name), (SILVER, quarantine_name(s.name)))],
    (GOLD, "customer_360"),
)
_PARTITIONED = {(SILVER, s.name): s for s in FILE_FEEDS if s.time_partition}


def request(store: TableStore, customer_ids: DataFrame) -> DataFrame:
    """Ids to erase as (``column``, ``id``): the customers, their accounts and loans, and those of an unfinished erasure."""
    customers = customer_ids.select("customer_id").where("customer_id IS NOT NULL").distinct()
    found = [customers.select(F.lit("customer_id").alias("column"), F.col("customer_id").alias("id"))]
    for table, column in (("accounts", "account_id"), ("loans", "loan_id")):
        owned = store.read(SILVER, table).join(customers, "customer_id", "left_semi")
        found.append(owned.select(F.lit(column).alias("column"), F.col(column).alias("id")))
    unfinished = store.read_or_none(META, KEYS)
    if unfinished is None or unfinished.isEmpty():
        store.replace(row_counts(store, TABLES), META, BEFORE)
    else:
        found.append(unfinished)
    store.replace(reduce(DataFrame.union, found).distinct(), META, KEYS)
    return store.read(META, KEYS)


def without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` that name none of the ids; a null id names nobody."""
    for column in set(ID_COLUMNS).intersection(rows.columns):
        rows = rows.join(keys.where(F.col("column") == column).select(F.col("id").alias(column)), column, "left_anti").select(rows.columns)
    return rows


def erase_from(store: TableStore, layer: str, name: str, keys: DataFrame) -> None:
    """Rewrite one table, or its months concerned, without the rows of ``keys``; without such rows it stays as it is."""
    rows, spec = store.read(layer, name), _PARTITIONED.get((layer, name))
    month = partition_of(spec) if spec else None
    ids = [F.col(c) for c in ID_COLUMNS if c in rows.columns]
    per_month = rows.select(*ids, (F.lit("") if month is None else month).alias("month"))
    all_rows, left = (df.groupBy("month").count() for df in (per_month, without(per_month, keys)))
    lost = all_rows.join(left.withColumnRenamed("count", "left"), "month", "left").where("left IS NULL OR left < count")
    concerned = [r["month"] for r in lost.collect()]
    if concerned and month is None:
        store.replace(without(rows, keys), layer, name)
    elif concerned:
        kept = without(store.read_partitions(layer, name, concerned), keys)
        dealt, in_place = (None, kept) if keys.count() <= FEW_ROWS else (kept, None)
        store.replace_partitions(dealt, layer, name, month, concerned, in_place)


def erase_customers(store: TableStore, customer_ids: DataFrame) -> tuple[DataFrame, list[str]]:
    """Delete all rows of the given customers (column ``customer_id``, exact text) from the tables in ``store``.

    Returns rows deleted and left for each table, and the folders of earlier
    table versions that another run wrote: this one may not delete them, so
    whoever runs the store has to. Erasing the same customers again deletes
    nothing. After a stop, the next call also finishes what was asked for before.
    """
    keys = request(store, customer_ids)
    if keys.count() <= FEW_ROWS:
        keys = F.broadcast(keys)  # so no row of the tables is shuffled
    for layer, name in TABLES:
        erase_from(store, layer, name, keys)
    before = {(r["layer"], r["table_name"]): r["rows"] for r in store.read(META, BEFORE).collect()}
    now = row_counts(store, TABLES).collect()
    report = [(r["layer"], r["table_name"], before[r["layer"], r["table_name"]] - r["rows"], r["rows"]) for r in now]
    remaining = [folder for layer, name in TABLES for folder in store.remove_old_versions(layer, name)]
    remaining += store.drop(META, KEYS) + store.drop(META, BEFORE)
    return store.spark.createDataFrame(report, "layer string, table_name string, rows_deleted bigint, rows_left bigint"), remaining

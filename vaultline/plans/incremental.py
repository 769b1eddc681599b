"""Upserts that rewrite only the partitions whose rows a batch replaces.

A feed with a time partition (transactions: the month of ``txn_ts``) keeps
its silver table in monthly partitions. Merging a batch rewrites only the
months holding current rows for its keys (found from a scan of the key and
time columns alone). Its new rows are added to their months, and every other
month is left as it is, so a late row doesn't cost a rewrite of its month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.operators.keys import latest_per_key, newest_wins_merge, upsert
from vaultline.plans.silver import held, stamp
from vaultline.spec import SourceSpec
from vaultline.storage import PART, TableStore

#: So many keys are sent to every task; more are joined by a shuffle.
FEW_ROWS = 1_000_000

Merge = Callable[[DataFrame | None, DataFrame, Sequence[str]], DataFrame]


def month_of(column: str) -> Column:
    """Partition value: the month of a time column as 'YYYY-MM' ('none' when unknown)."""
    return F.coalesce(F.date_format(F.col(column), "yyyy-MM"), F.lit("none"))


def partition_of(spec: SourceSpec) -> Column | None:
    return month_of(spec.time_partition) if spec.time_partition else None


def rows_with_keys(current: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``current`` whose key ``batch`` holds too."""
    return current.join(batch.select(*keys), list(keys), "left_semi")


def touched_partitions(
    current: DataFrame, batch: DataFrame, keys: Sequence[str], partition: Column, stable: bool = False
) -> list[str]:
    """Partitions a merge of ``batch`` can change: those of its rows and of current rows with its keys.

    Finding the current rows reads only the key and time columns. With
    ``stable`` (a key's time never changes) that lookup is skipped. The
    result has one value per partition (months), so it is collected.
    """
    found = batch.select(partition.alias("p"))
    if not stable:
        theirs = current.select(*keys, partition.alias("p")).join(
            batch.select(*keys).distinct(), list(keys), "left_semi"
        )
        found = found.union(theirs.select("p"))
    return sorted(r["p"] for r in found.distinct().collect())


def merge_partitions(
    store: TableStore,
    layer: str,
    name: str,
    batch: DataFrame,
    keys: Sequence[str],
    partition: Column,
    merge: Merge = newest_wins_merge,
    stable: bool = False,
    replaced: DataFrame | None = None,
) -> tuple[list[str], DataFrame | None]:
    """Merge ``batch`` into a partitioned table, rewriting only partitions whose rows it replaces.

    ``replaced`` holds the keys and partition columns of the table's rows with the
    batch's keys, if the caller has looked them up. If they are few, only they meet
    the batch; the other rows of their partitions are written by the tasks that
    read them. Over ``FEW_ROWS`` are merged with all rows of the touched partitions.

    Returns the touched partitions and their rows before the merge (commit
    folders are immutable, so that frame still reads the old rows afterwards).
    """
    if not store.exists(layer, name):
        store.replace(merge(None, batch, keys), layer, name, partition)
        return store.partitions(layer, name), None
    gaining = {r["p"] for r in batch.select(partition.alias("p")).distinct().collect()}
    if replaced is None:
        current = store.read_partitions(layer, name, sorted(gaining)) if stable else store.read(layer, name)
        replaced = None if current is None else rows_with_keys(current.select(*keys, partition.alias(PART)), batch, keys)
        month = F.col(PART)
    else:
        month = partition
    if replaced is None:
        store.replace_partitions(merge(None, batch, keys), layer, name, partition, [])
        return sorted(gaining), None
    with held(replaced.select(*keys, month.alias(PART))) as found:
        counts = {r[PART]: r["count"] for r in found.groupBy(PART).count().collect()}
        touched = sorted(gaining | set(counts))
        before = store.read_partitions(layer, name, touched)
        if sum(counts.values()) > FEW_ROWS:
            store.replace_partitions(merge(before, batch, keys), layer, name, partition, touched)
            return touched, before
        changed = sorted(set(counts) | gaining.intersection(store.scattered_partitions(layer, name)))
        few, old = F.broadcast(found.select(*keys)), store.read_partitions(layer, name, changed)
        merged, others = merge(None, batch.join(few, list(keys), "left_anti"), keys), None
        if old is not None:
            again = merge(old.join(few, list(keys), "left_semi"), batch.join(few, list(keys), "left_semi"), keys)
            merged = merged.unionByName(again, allowMissingColumns=True)
            others = old.join(few, list(keys), "left_anti")
        store.replace_partitions(merged, layer, name, partition, changed, others)
    return touched, before


def upsert_few(
    store: TableStore, layer: str, name: str, batch: DataFrame, keys: Sequence[str], partition: Column
) -> None:
    """Upsert a stored ``batch``, one row per key, that is small beside its partitioned table.

    The table's other rows are written by the tasks that read them, so only
    the batch is shuffled. A batch of over ``FEW_ROWS`` rows is merged as usual.
    """
    if batch.count() > FEW_ROWS:
        merge_partitions(store, layer, name, batch, keys, partition, upsert)
        return
    mine = F.broadcast(batch.select(*keys))
    current = store.read(layer, name)
    months = batch.select(partition.alias("p")).union(current.join(mine, list(keys), "left_semi").select(partition.alias("p")))
    touched = sorted(r["p"] for r in months.distinct().collect())
    if touched:
        old = store.read_partitions(layer, name, touched)
        others = None if old is None else old.join(mine, list(keys), "left_anti")
        store.replace_partitions(batch, layer, name, partition, touched, others)


def upsert_history(store: TableStore, layer: str, spec: SourceSpec, rows: DataFrame, run_ts: dt.datetime | None) -> None:
    """Upsert the newest of ``rows`` per key into a monthly table that they replace for the most part.

    ``rows`` may hold a key many times. They are dealt out by month and key, which
    both brings a key's rows together and fills few files, so each row is
    shuffled once. This can't settle keys with rows in several months or with
    none but the table's; a look at keys and months alone finds them. If there are
    over ``FEW_ROWS``, everything is merged by key and then dealt to its month.
    """
    keys, month, time = list(spec.primary_key), partition_of(spec), spec.time_partition
    current = store.read_or_none(layer, spec.name)
    months = rows.select(*keys, (F.year(time) * 12 + F.month(time)).alias("month"))
    if current is not None:
        months = months.union(current.select(*keys, F.lit(None).cast("int")))
    span = months.groupBy(*keys).agg(F.min("month").alias("first"), F.max("month").alias("last"))
    with held(span.where("first IS NULL OR first < last").select(*keys)) as others:
        n = others.count()
        if n > FEW_ROWS:
            store.replace(upsert(current, stamp(latest_per_key(rows, keys), run_ts), keys), layer, spec.name, month)
            return
        mine, rest = rows, None
        if n:
            few = F.broadcast(others)
            mine = rows.join(few, keys, "left_anti")
            old = None if current is None else current.join(few, keys, "left_semi")
            rest = upsert(old, stamp(latest_per_key(rows.join(few, keys, "left_semi"), keys), run_ts), keys)
        by_month = mine.withColumn(PART, month).repartitionByRange(PART, *keys)
        newest = stamp(latest_per_key(by_month, [PART, *keys]).drop(PART), run_ts)
        store.replace(rest, layer, spec.name, month, newest)

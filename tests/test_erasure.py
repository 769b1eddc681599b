"""Erased customers leave no row and no file behind, also if the erasure stops midway."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from vaultline import jobs
from vaultline.plans import erasure, quality
from vaultline.plans.pipeline import SILVER, Batch
from vaultline.workspace import new_store


@pytest.fixture(scope="module")
def batch_store(spark, data_root):
    """A store as a nightly run leaves it."""
    store = new_store(spark, "erasure-test")
    try:
        Batch(spark, store).run(jobs.landed_feeds(spark, f"{data_root}/sf0.001"))
    except quality.QualityGateFailed:
        pass
    return store


def _ids_in_files(root: str) -> set[str]:
    found = set()
    for file in Path(root.removeprefix("file:")).rglob("*.parquet"):
        table = pq.read_table(file, partitioning=None)
        for column in {"customer_id", "account_id", "loan_id", "id"}.intersection(table.column_names):
            found.update(table[column].to_pylist())
    return found


def _owned(store, customer: str) -> set[str]:
    mine = [store.read(SILVER, t).where(f"customer_id = '{customer}'").select(c) for t, c in (("accounts", "account_id"), ("loans", "loan_id"))]
    return {customer} | {r[0] for df in mine for r in df.collect()}


def test_customers_are_erased_from_every_table_and_file(spark, batch_store, monkeypatch):
    store = batch_store
    borrower = store.read(SILVER, "loans").join(store.read(SILVER, "accounts"), "customer_id").first()["customer_id"]
    ids = _owned(store, borrower)
    assert len(ids) > 2 and ids <= _ids_in_files(store.root)
    before = {(layer, name): store.read(layer, name) for layer, name in erasure.TABLES}
    counts = {table: df.count() for table, df in before.items()}
    expected = {table: erasure.without(df, spark.createDataFrame([(c, i) for i in ids for c in erasure.ID_COLUMNS], "column string, id string")).count()
                for table, df in before.items()}

    done = []
    whole = erasure.erase_from

    def stops(store, layer, name, keys):
        if len(done) == 8:
            raise RuntimeError("stopped midway")
        whole(store, layer, name, keys)
        done.append(name)

    who = spark.createDataFrame([(borrower,), (None,)], "customer_id string")
    monkeypatch.setattr(erasure, "erase_from", stops)
    with pytest.raises(RuntimeError, match="midway"):
        erasure.erase_customers(store, who)
    monkeypatch.setattr(erasure, "erase_from", whole)
    report, remaining = erasure.erase_customers(store, who)
    got = {(r["layer"], r["table_name"]): (r["rows_deleted"], r["rows_left"]) for r in report.collect()}
    assert got == {table: (n - expected[table], expected[table]) for table, n in counts.items()}
    assert sum(n for n, _ in got.values()) > 0 and remaining == []
    assert not ids & _ids_in_files(store.root)

    again, _ = erasure.erase_customers(store, who)
    assert {r["rows_deleted"] for r in again.collect()} == {0}


def test_versions_of_another_run_are_named_not_deleted(spark, batch_store):
    later = type(batch_store)(spark, batch_store.root)
    who = later.read(SILVER, "customers").limit(1).select("customer_id")
    who = spark.createDataFrame(who.collect(), "customer_id string")
    _, remaining = erasure.erase_customers(later, who)
    assert remaining and all(Path(folder.removeprefix("file:")).exists() for folder in remaining)


@pytest.mark.parametrize("few", [1_000_000, 0])
def test_months_are_rewritten_without_a_shuffle_for_few_ids(spark, batch_store, monkeypatch, few):
    moved, write = [], type(batch_store)._write

    def watched(self, df, path, partition=None, in_place=None):
        if "/silver/transactions/" in path:
            moved.append(df is not None or "Exchange hashpartitioning" in in_place._jdf.queryExecution().executedPlan().toString())
        write(self, df, path, partition, in_place)

    monkeypatch.setattr(erasure, "FEW_ROWS", few)
    monkeypatch.setattr(type(batch_store), "_write", watched)
    rows = batch_store.read(SILVER, "transactions").join(batch_store.read(SILVER, "accounts"), "account_id")
    who = spark.createDataFrame([(rows.first()["customer_id"],)], "customer_id string")
    left = batch_store.count(SILVER, "transactions") - rows.join(who, "customer_id").count()
    erasure.erase_customers(batch_store, who)
    assert moved == [few == 0] and batch_store.count(SILVER, "transactions") == left

"""Withdrawn deliveries leave the tables as if they had never come; shared copies join like the originals."""

from __future__ import annotations

import datetime as dt
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from vaultline import jobs
from vaultline.plans.pipeline import SILVER, Batch
from vaultline.plans.sharing import SHARED, share
from vaultline.plans.silver import quarantine_state, silver_state
from vaultline.plans.withdrawal import withdraw
from vaultline.spec import TRANSACTIONS
from vaultline.storage import TableStore
from vaultline.workspace import new_store

NOW = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_withdrawn_deliveries_leave_no_trace(spark, data_root, scale):
    landed = jobs.landed(spark, f"{data_root}/{scale}", "transactions")
    batch = Batch(spark, new_store(spark, "withdrawal-test"), [TRANSACTIONS])
    batch.bronze({"transactions": landed})
    batch.silver({"transactions": landed})
    store, wrong = batch.store, (F.col("landed_at") >= "2025-03-01") & (F.col("landed_at") < "2025-05-01")
    before = store.read(SILVER, "transactions")
    deliveries = landed.where(wrong).selectExpr("file_name AS _source_file", "landed_at AS _ingest_ts").distinct()
    changed = withdraw(store, TRANSACTIONS, deliveries, NOW)

    rest = landed.where(~wrong)
    want = silver_state(rest, TRANSACTIONS).drop("_silver_updated_ts")
    got = store.read(SILVER, "transactions").select(want.columns)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    rejects, expected = store.read(SILVER, "transactions_quarantine"), quarantine_state(rest, TRANSACTIONS)
    assert rejects.exceptAll(expected).count() == expected.exceptAll(rejects).count() == 0

    rows = {r["txn_id"]: r for r in changed.collect()}
    came = {r["txn_id"] for r in before.join(deliveries, ["_source_file", "_ingest_ts"], "left_semi").collect()}
    left = {r["txn_id"] for r in want.select("txn_id").collect()}
    assert rows.keys() == came and {r["action"] for r in rows.values()} == {"restored", "removed"}
    assert all((i in left) == (r["action"] == "restored") == (r["txn_ts"] is not None) for i, r in rows.items())
    assert withdraw(store, TRANSACTIONS, deliveries, NOW).count() == 0
    assert store.read(SILVER, "transactions").count() == len(left)


def test_withdrawal_moves_only_restored_rows(spark, tiny, monkeypatch):
    """Rows handed over as ``in_place`` are written by the tasks that read them."""
    moved, write = [], TableStore.replace_partitions

    def watched(store, df, *args):
        moved.append(df.count())
        return write(store, df, *args)

    monkeypatch.setattr(TableStore, "replace_partitions", watched)
    changed = jobs.withdraw_deliveries(spark, tiny)
    assert moved == [changed.where("action = 'restored'").count()]


def test_shared_copies_join_like_the_originals(spark, tiny):
    """The secret is made up for the test."""
    silver = {name: jobs.silver(spark, tiny, name) for name in ("customers", "accounts")}
    store = new_store(spark, "sharing-test")
    share(store, silver, "made-up")
    customers, accounts = (store.read(SHARED, name) for name in silver)
    assert not {"first_name", "last_name", "email"}.intersection(customers.columns)
    assert not [c for c in customers.columns + accounts.columns if c.startswith("_")]
    ids = {r[0] for r in silver["customers"].select("customer_id").collect()}
    assert {r[0] for r in customers.select("customer_id").collect()} == {hashlib.sha256(f"made-up:{i}".encode()).hexdigest() for i in ids}
    joined = lambda a, b: a.join(b, "customer_id").count()
    assert joined(customers, accounts) == joined(*silver.values()) > 0
    assert accounts.count() == silver["accounts"].count()


def test_tokens_are_stored_in_little_more_room_than_their_bytes(spark):
    """A token's 64 digits stand for 32 bytes."""
    store = new_store(spark, "sharing-size-test")
    share(store, {"ids": spark.range(20_000).selectExpr("CAST(id AS STRING) AS txn_id")}, "made-up")
    files = Path(store.table_path(SHARED, "ids").removeprefix("file:")).rglob("*.parquet")
    assert sum(f.stat().st_size for f in files) < 20_000 * 45

"""Streams, ordered replay and the watermark load end in the same state as the batch, across stops."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vaultline import jobs
from vaultline.plans import marts
from vaultline.plans.silver import prepare
from vaultline.sources.landing import to_bronze
from vaultline.spec import TRANSACTIONS
from vaultline.storage import TableStore
from vaultline.streaming import replay
from vaultline.streaming import transactions as streams
from vaultline.streaming.replay import APPLIED_LOG, MARK_LOG, replay_deliveries, watermark_load


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land(landed, folder, first, split_at):
    wave = landed.where(F.col("landed_at") < split_at) if first else landed.where(F.col("landed_at") >= split_at)
    key = F.concat_ws("@", "file_name", F.date_format("landed_at", "yyyyMMddHHmmss"))
    wave.withColumn("delivery", key).repartition(4).write.mode("append").partitionBy("delivery").parquet(folder)


def test_streams_survive_a_stop(spark, tiny, scratch):
    landed = jobs.landed(spark, tiny, "transactions")
    split_at = dt.datetime(2025, 1, 1)
    folder = os.path.join(scratch, "landing")
    bronze_store = TableStore(spark, os.path.join(scratch, "b"))
    daily_store = TableStore(spark, os.path.join(scratch, "d"))
    for first in (True, False):
        _land(landed, folder, first, split_at)
        streams.bronze_stream(spark, folder, landed.schema, bronze_store, os.path.join(scratch, "ckb"),
                              max_files_per_trigger=200).awaitTermination()
        streams.daily_stream(spark, folder, landed.schema, daily_store, os.path.join(scratch, "ckd"),
                             max_files_per_trigger=200).awaitTermination()
    assert _same(bronze_store.read("bronze", "transactions"), to_bronze(landed, TRANSACTIONS))
    silver = daily_store.read("silver", "transactions").drop("_silver_updated_ts")
    assert _same(silver, jobs.silver(spark, tiny, "transactions").drop("_silver_updated_ts"))
    daily = daily_store.read("gold", "daily_transactions").drop("_gold_updated_ts")
    assert _same(daily, jobs.daily_view(spark, tiny).drop("_gold_updated_ts"))
    rejects = daily_store.read("silver", "transactions_quarantine")
    assert rejects.count() == jobs.quarantine_preview(spark, tiny, "transactions").count()


def test_replay_resumes_at_first_unapplied_delivery(spark, tiny, scratch):
    landed = jobs.landed(spark, tiny, "transactions")
    store = TableStore(spark, scratch)
    assert replay_deliveries(store, landed, TRANSACTIONS, deliveries_per_step=150, max_steps=2) == 2
    assert store.count("_meta", APPLIED_LOG) == 300
    replay_deliveries(store, landed, TRANSACTIONS, deliveries_per_step=150)
    applied = store.read("_meta", APPLIED_LOG)
    assert applied.count() == landed.select("file_name", "landed_at").distinct().count()
    assert applied.groupBy("file_name", "landed_at").count().where("count > 1").count() == 0
    got = store.read("silver", "transactions").drop("_silver_updated_ts")
    assert _same(got, jobs.silver(spark, tiny, "transactions").drop("_silver_updated_ts"))
    assert replay_deliveries(store, landed, TRANSACTIONS, deliveries_per_step=150) == 0


def test_watermark_with_long_lookback_equals_silver(spark, tiny, scratch):
    landed = jobs.landed(spark, tiny, "transactions")
    store = TableStore(spark, scratch)
    marks = watermark_load(store, landed, TRANSACTIONS, dt.timedelta(days=10_000))
    assert marks.agg(F.sum("skipped_late_rows")).first()[0] == 0
    got = store.read("silver", "transactions").drop("_silver_updated_ts")
    assert _same(got, jobs.silver(spark, tiny, "transactions").drop("_silver_updated_ts"))


def test_watermark_skips_rows_behind_mark(spark, scratch):
    # Made-up deliveries for the test: the second carries a row far older than the first's newest.
    rows = [
        ("T1", "A1", "2025-06-01 10:00:00", "1.00", "debit", "card", None, "posted", None, "f1", dt.datetime(2025, 6, 2)),
        ("T2", "A1", "2025-01-01 10:00:00", "2.00", "debit", "card", None, "posted", None, "f2", dt.datetime(2025, 6, 3)),
        ("T3", "A1", "2025-05-30 10:00:00", "3.00", "debit", "card", None, "posted", None, "f2", dt.datetime(2025, 6, 3)),
    ]
    landed = spark.createDataFrame(
        rows, "txn_id string, account_id string, txn_ts string, amount string, txn_type string, channel string, "
              "merchant_category string, status string, currency string, file_name string, landed_at timestamp_ntz")
    store = TableStore(spark, scratch)
    marks = {r["file_name"]: r for r in watermark_load(store, landed, TRANSACTIONS, dt.timedelta(days=7)).collect()}
    assert marks["f1"]["mark"] is None and marks["f2"]["skipped_late_rows"] == 1
    assert sorted(r["txn_id"] for r in store.read("silver", "transactions").collect()) == ["T1", "T3"]
    assert store.count("_meta", MARK_LOG) == 2


def test_replayed_micro_batch_changes_nothing(spark, tiny, scratch):
    landed = jobs.landed(spark, tiny, "transactions")
    first = landed.where(F.col("landed_at") < dt.datetime(2025, 1, 1))
    store = TableStore(spark, scratch)
    streams.upsert_micro_batch(store, first, 0, TRANSACTIONS, dt.datetime(2026, 1, 1))
    silver_once = store.read("silver", "transactions")
    rejects_once = store.count("silver", "transactions_quarantine")
    # The same batch id again, as after a crash between the writes and the checkpoint commit.
    streams.upsert_micro_batch(store, first, 0, TRANSACTIONS, dt.datetime(2026, 1, 1))
    assert _same(store.read("silver", "transactions"), silver_once)
    assert store.count("silver", "transactions_quarantine") == rejects_once
    store.append_once(to_bronze(first, TRANSACTIONS), "bronze", "transactions", "batch000000000")
    assert store.append_once(to_bronze(first, TRANSACTIONS), "bronze", "transactions", "batch000000000") is None
    assert store.count("bronze", "transactions") == first.count()


def test_stream_crash_inside_a_micro_batch_then_restart(spark, tiny, scratch):
    landed = jobs.landed(spark, tiny, "transactions")
    folder = os.path.join(scratch, "landing")
    checkpoint = os.path.join(scratch, "ck")
    store = TableStore(spark, os.path.join(scratch, "s"))
    _land(landed, folder, True, dt.datetime(2100, 1, 1))
    stream = streams.read_landing_stream(spark, folder, landed.schema, max_files_per_trigger=150)

    def crash_after_writes(batch, batch_id):
        streams.upsert_micro_batch(store, batch, batch_id, TRANSACTIONS, None)
        if batch_id == 1:
            raise RuntimeError("stopped after the writes, before the batch was committed")

    query = stream.writeStream.foreachBatch(crash_after_writes).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    try:
        query.awaitTermination()
    except Exception:
        pass
    streams.silver_stream(spark, folder, landed.schema, store, checkpoint, max_files_per_trigger=150).awaitTermination()
    got = store.read("silver", "transactions").drop("_silver_updated_ts")
    assert _same(got, jobs.silver(spark, tiny, "transactions").drop("_silver_updated_ts"))
    assert store.count("silver", "transactions_quarantine") == jobs.quarantine_preview(spark, tiny, "transactions").count()


LANDED = (
    "txn_id string, account_id string, txn_ts string, amount string, txn_type string, channel string, "
    "merchant_category string, status string, currency string, file_name string, landed_at timestamp_ntz"
)


def _delivery(spark, day, *rows):
    """Made-up transactions for the test: (id, time or None), delivered on a day of June."""
    tail = (f"f{day}", dt.datetime(2025, 6, day))
    return spark.createDataFrame([(i, "A1", ts, "1.00", "debit", "card", None, "posted", None, *tail) for i, ts in rows], LANDED)


def _stop(*_, **__):
    raise RuntimeError("stopped")


def test_day_is_recounted_after_a_stop_between_silver_and_mart(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    streams.daily_micro_batch(store, _delivery(spark, 1, ("T1", "2025-05-01 10:00:00"), ("T2", "2025-05-01 11:00:00")), 0, TRANSACTIONS, None)
    moved = _delivery(spark, 2, ("T1", "2025-04-03 10:00:00"))
    with monkeypatch.context() as patch:
        patch.setattr(streams, "refresh_daily", _stop)
        with pytest.raises(RuntimeError, match="stopped"):
            streams.daily_micro_batch(store, moved, 1, TRANSACTIONS, None)
    streams.daily_micro_batch(store, moved, 1, TRANSACTIONS, None)
    expected = marts.daily_transactions(store.read("silver", "transactions")).drop("_gold_updated_ts")
    assert _same(store.read("gold", "daily_transactions").drop("_gold_updated_ts"), expected)
    assert expected.count() == 2


def test_replay_stores_rejects_once_after_a_stop_and_a_new_delivery(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    landed = _delivery(spark, 1, ("T1", None), ("T2", "2025-05-01 10:00:00"))
    with monkeypatch.context() as patch:
        patch.setattr(replay, "_upsert", _stop)
        with pytest.raises(RuntimeError, match="stopped"):
            replay_deliveries(store, landed, TRANSACTIONS, deliveries_per_step=2)
    landed = landed.union(_delivery(spark, 2, ("T3", None), ("T4", "2025-05-02 10:00:00")))
    assert replay_deliveries(store, landed, TRANSACTIONS, deliveries_per_step=2) == 1
    assert sorted(r["txn_id"] for r in store.read("silver", "transactions_quarantine").collect()) == ["T1", "T3"]
    assert sorted(r["txn_id"] for r in store.read("silver", "transactions").collect()) == ["T2", "T4"]


def test_a_micro_batch_is_held_while_it_is_handled(spark, tiny, scratch):
    """So its landing files are read once, however often its rows are used."""
    landed = jobs.landed(spark, tiny, "transactions").limit(50)
    landed.write.parquet(f"{scratch}/landing")
    seen = []

    def handle(batch, batch_id):
        seen.append((batch.count(), batch.storageLevel.useMemory, batch))

    stream = streams.read_landing_stream(spark, f"{scratch}/landing", landed.schema)
    streams._run(stream, handle, f"{scratch}/checkpoint").awaitTermination()
    assert sum(n for n, _, _ in seen) == 50 and all(held for _, held, _ in seen)
    assert not any(batch.storageLevel.useMemory for _, _, batch in seen)


def test_a_micro_batch_is_prepared_once(spark, scratch):
    """The lookup of touched months, the days and the merge read one kept result, which goes when they are done."""
    columns = (
        "txn_id string, account_id string, txn_ts string, amount string, txn_type string, channel string, "
        "merchant_category string, status string, file_name string, landed_at timestamp_ntz"
    )
    row = ("T1", "A1", "2025-01-01 10:00:00", "5.00", "debit", "card", None, "posted", "a.csv", dt.datetime(2025, 1, 2))
    batch, seen = spark.createDataFrame([row], columns), []

    class Watched(TableStore):
        def replace(self, df, layer, *rest):
            if layer == "silver":
                seen.append("InMemoryTableScan" in df._jdf.queryExecution().executedPlan().toString())
            return super().replace(df, layer, *rest)

    streams.daily_micro_batch(Watched(spark, scratch), batch, 0, TRANSACTIONS, None)
    assert seen == [True]
    valid = prepare(to_bronze(batch, TRANSACTIONS), TRANSACTIONS).valid
    assert "InMemoryTableScan" not in valid._jdf.queryExecution().executedPlan().toString()

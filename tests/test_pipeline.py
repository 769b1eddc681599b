"""The batch over a table store: run order, reruns, restarts, the gate, schema widening and commits."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from vaultline import jobs
from vaultline.plans import quality
from vaultline.plans.incremental import month_of
from vaultline.plans.pipeline import BRONZE, GOLD, SILVER, Batch
from vaultline.sources.landing import read_csv_landing
from vaultline.spec import CUSTOMERS, FILE_FEEDS, TRANSACTIONS
from vaultline.storage import TableStore
from vaultline.workspace import new_store


def _run(batch, feeds):
    try:
        batch.run(feeds)
    except quality.QualityGateFailed:
        pass
    return {(r["layer"], r["table_name"]): r["rows"] for r in batch.table_counts().collect()}


def test_nightly_then_rerun_only_appends_grow(spark, tiny):
    store = new_store(spark, "test-rerun")
    feeds = jobs.landed_feeds(spark, tiny)
    first = _run(Batch(spark, store), feeds)
    silver_before = store.read(SILVER, "transactions").drop("_silver_updated_ts")
    gold_before = store.read(GOLD, "customer_360").drop("_gold_updated_ts")
    second = _run(Batch(spark, store), feeds)
    assert len(first) == 19
    for key, rows in first.items():
        if key in {(BRONZE, "transactions"), (SILVER, "transactions_quarantine")}:
            assert second[key] == 2 * rows
        else:
            assert second[key] == rows, key
    after = store.read(SILVER, "transactions").drop("_silver_updated_ts")
    assert after.exceptAll(silver_before).count() == 0 and silver_before.exceptAll(after).count() == 0
    gold_after = store.read(GOLD, "customer_360").drop("_gold_updated_ts")
    assert gold_after.exceptAll(gold_before).count() == 0


def test_gate_writes_report_then_names_failures(spark, tiny):
    store = new_store(spark, "test-gate")
    batch = Batch(spark, store)
    feeds = jobs.landed_feeds(spark, tiny)
    batch.bronze(feeds)
    batch.silver(feeds)
    batch.gold()
    report = {r["check"]: r["result"] for r in batch.quality_report().collect()}
    failed = sorted(k for k, v in report.items() if v == "FAIL")
    if failed:
        with pytest.raises(quality.QualityGateFailed) as err:
            batch.quality_gate()
        assert sorted(err.value.failed) == failed
        assert str(len(failed)) in str(err.value)
    else:
        batch.quality_gate()
    assert store.count("quality", "dq_report") == 6


def test_gate_passes_and_fails_on_made_up_tables(spark):
    # Made-up silver rows for the test: one clean set, one with every defect.
    cust = spark.createDataFrame([("C1",), ("C2",)], "customer_id string")
    acct = spark.createDataFrame([("A1", "C1")], "account_id string, customer_id string")
    txn = spark.createDataFrame([("T1", 5.0)], "txn_id string, amount double")
    credit = spark.createDataFrame([(700,)], "credit_score int")
    good = quality.quality_report(quality.standard_checks(cust, acct, txn, credit, cust))
    assert {r["result"] for r in good.collect()} == {"PASS"}
    bad_cust = spark.createDataFrame([("C1",), ("C1",), (None,)], "customer_id string")
    bad_acct = spark.createDataFrame([("A1", "C9"), ("A2", None)], "account_id string, customer_id string")
    bad_txn = spark.createDataFrame([("T1", -5.0), ("T1", None)], "txn_id string, amount double")
    bad_credit = spark.createDataFrame([(299,), (300,), (850,), (851,), (None,)], "credit_score int")
    bad = quality.quality_report(quality.standard_checks(bad_cust, bad_acct, bad_txn, bad_credit, cust))
    got = {r["check"]: (r["failing_rows"], r["result"]) for r in bad.collect()}
    assert got[quality.UNIQUE_CUSTOMERS] == (2, "FAIL")
    assert got[quality.UNIQUE_TRANSACTIONS] == (1, "FAIL")
    assert got[quality.ORPHAN_ACCOUNTS] == (2, "FAIL")
    assert got[quality.NEGATIVE_AMOUNTS] == (1, "FAIL")
    assert got[quality.SCORE_RANGE] == (2, "FAIL")
    assert got[quality.COUNT_MATCH] == (1, "FAIL")
    with pytest.raises(quality.QualityGateFailed, match="6 quality rules"):
        quality.enforce(bad)


def test_unfinished_commit_is_never_read(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(spark.createDataFrame([(1,)], "n int"), SILVER, "t")
    broken = store._next_path(SILVER, "t", "replace")
    spark.createDataFrame([(2,), (3,)], "n int").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(broken)
    assert [r["n"] for r in store.read(SILVER, "t").collect()] == [1]
    store.replace(spark.createDataFrame([(4,)], "n int"), SILVER, "t")
    assert [r["n"] for r in store.read(SILVER, "t").collect()] == [4]


def test_csv_landing_widens_bronze_when_a_column_appears(spark, scratch):
    # Made-up transaction deliveries for the test: the later file adds a currency column.
    old = os.path.join(scratch, "land1")
    new = os.path.join(scratch, "land2")
    os.makedirs(old)
    os.makedirs(new)
    with open(os.path.join(old, "transactions_20250630.csv"), "w") as fh:
        fh.write("txn_id,account_id,txn_ts,amount,txn_type,channel,merchant_category,status\n")
        fh.write("T1,A1,2025-06-30 10:00:00,12.50,debit,card,grocery,posted\n")
        fh.write("T2,A1,2025-06-30 11:00:00,,debit,,grocery,posted\n")
    with open(os.path.join(new, "transactions_20250701.csv"), "w") as fh:
        fh.write("txn_id,account_id,txn_ts,amount,txn_type,channel,merchant_category,status,currency\n")
        fh.write("T3,A1,2025-07-01 09:00:00,3.00,debit,card,grocery,posted,USD\n")
    store = TableStore(spark, os.path.join(scratch, "store"))
    for folder in (old, new):
        Batch(spark, store, [TRANSACTIONS]).bronze({"transactions": read_csv_landing(spark, folder)})
    bronze = store.read(BRONZE, "transactions")
    rows = {r["txn_id"]: r for r in bronze.collect()}
    assert "currency" in bronze.columns
    assert rows["T1"]["currency"] is None and rows["T3"]["currency"] == "USD"
    assert rows["T2"]["amount"] is None and rows["T1"]["_source_file"] == "transactions_20250630.csv"


def test_restart_after_stop_midway_gives_same_customer_view(spark, tiny):
    feeds = jobs.landed_feeds(spark, tiny)
    store = new_store(spark, "test-restart")
    Batch(spark, store).bronze(feeds)
    Batch(spark, store, [s for s in FILE_FEEDS if s.name == "customers"]).silver({"customers": feeds["customers"]})
    again = Batch(spark, store)
    try:
        again.run(feeds)
    except quality.QualityGateFailed:
        pass
    got = store.read(GOLD, "customer_360").drop("_gold_updated_ts")
    fresh = jobs.customer_360_view(spark, tiny).drop("_gold_updated_ts")
    assert got.exceptAll(fresh).count() == 0 and fresh.exceptAll(got).count() == 0
    keys = store.read(SILVER, "customers").groupBy("customer_id").count().where(F.col("count") > 1)
    assert keys.count() == 0


def test_disabled_database_feed_reads_nothing(spark, scratch):
    from vaultline.plans.pipeline import table_feed_run
    from vaultline.spec import BRANCHES

    def must_not_read():
        raise AssertionError("a disabled feed must not be read")

    store = TableStore(spark, scratch)
    assert table_feed_run(store, BRANCHES, must_not_read, dt.datetime(2026, 1, 1)) is None
    assert not store.exists(BRONZE, "branches")


def test_partition_merge_rewrites_only_touched_months(spark, scratch):
    import datetime as dt2

    from vaultline.plans.incremental import merge_partitions, month_of

    store = TableStore(spark, scratch)
    part = month_of("ts")
    schema = "k string, ts timestamp, v string, _ingest_ts timestamp_ntz"
    first = spark.createDataFrame(
        [("a", dt2.datetime(2025, 1, 5), "x", dt2.datetime(2025, 1, 6)),
         ("b", dt2.datetime(2025, 2, 5), "y", dt2.datetime(2025, 2, 6)),
         ("c", dt2.datetime(2025, 3, 5), "z", dt2.datetime(2025, 3, 6))], schema)
    merge_partitions(store, SILVER, "t", first, ["k"], part)
    assert store.partitions(SILVER, "t") == ["2025-01", "2025-02", "2025-03"]
    # "b" moves from February to March, emptying February; "d" is new in April.
    second = spark.createDataFrame(
        [("b", dt2.datetime(2025, 3, 9), "y2", dt2.datetime(2025, 3, 10)),
         ("d", dt2.datetime(2025, 4, 1), "w", dt2.datetime(2025, 4, 2))], schema)
    touched, before = merge_partitions(store, SILVER, "t", second, ["k"], part)
    assert touched == ["2025-02", "2025-03", "2025-04"]
    assert sorted(r["k"] for r in before.collect()) == ["b", "c"]
    assert store.partitions(SILVER, "t") == ["2025-01", "2025-03", "2025-04"]
    got = sorted((r["k"], r["v"]) for r in store.read(SILVER, "t").collect())
    assert got == [("a", "x"), ("b", "y2"), ("c", "z"), ("d", "w")]
    assert store.count(SILVER, "t") == 4


def test_new_rows_are_added_to_their_month_without_rewriting_it(spark, scratch, monkeypatch):
    from vaultline import storage
    from vaultline.plans.incremental import merge_partitions, month_of

    monkeypatch.setattr(storage, "MOST_FOLDERS", 3)
    store = TableStore(spark, scratch)

    def merged(*rows):
        schema = "k string, ts timestamp, v string, _ingest_ts timestamp_ntz"
        made = [(k, dt.datetime(2025, month, 5), v, dt.datetime(2025, 6, day)) for k, month, v, day in rows]
        merge_partitions(store, SILVER, "t", spark.createDataFrame(made, schema), ["k"], month_of("ts"))
        return sorted((r["k"], r["v"]) for r in store.read(SILVER, "t").collect())

    def files(month):
        return set(store.read_partitions(SILVER, "t", [month]).inputFiles())

    merged(("a", 1, "x", 1), ("b", 2, "y", 1), ("c", 2, "z", 1))
    january, february = files("2025-01"), files("2025-02")
    assert merged(("d", 1, "late", 2), ("b", 2, "y2", 2)) == [("a", "x"), ("b", "y2"), ("c", "z"), ("d", "late")]
    assert january < files("2025-01") and not february & files("2025-02")
    merged(("e", 1, "late", 3))
    assert january < files("2025-01")
    assert len(merged(("f", 1, "late", 4))) == 6
    assert not january & files("2025-01"), "a month with many folders is written anew"


@pytest.mark.parametrize("few", [1_000_000, 0])
def test_history_upsert_keeps_the_newest_row_of_each_key(spark, scratch, monkeypatch, few):
    """Also of keys that change their month or that only the table holds, however many these are."""
    from vaultline.plans import incremental

    monkeypatch.setattr(incremental, "FEW_ROWS", few)
    store = TableStore(spark, scratch)

    def upserted(*rows):
        schema = "txn_id string, txn_ts timestamp, v string, _ingest_ts timestamp_ntz"
        made = [(k, dt.datetime(2025, month, 5), v, dt.datetime(2025, 6, day)) for k, month, v, day in rows]
        incremental.upsert_history(store, SILVER, TRANSACTIONS, spark.createDataFrame(made, schema), dt.datetime(2026, 1, 1))
        table = store.read(SILVER, "transactions").select("txn_id", F.month("txn_ts"), "v", F.year("_silver_updated_ts"))
        return sorted(map(tuple, table.collect()))

    first = upserted(("a", 1, "old", 1), ("a", 1, "new", 2), ("b", 1, "old", 1), ("b", 2, "new", 2), ("c", 3, "x", 1))
    assert first == [("a", 1, "new", 2026), ("b", 2, "new", 2026), ("c", 3, "x", 2026)]
    second = upserted(("a", 4, "moved", 3), ("d", 3, "y", 3))
    assert second == [("a", 4, "moved", 2026), ("b", 2, "new", 2026), ("c", 3, "x", 2026), ("d", 3, "y", 2026)]
    assert store.partitions(SILVER, "transactions") == ["2025-02", "2025-03", "2025-04"]


def test_a_rerun_shuffles_each_transaction_once(spark, scratch):
    columns = (
        "txn_id string, account_id string, txn_ts string, amount string, txn_type string, channel string, "
        "merchant_category string, status string, file_name string, landed_at timestamp_ntz"
    )
    row = ("T1", "A1", "2025-01-01 10:00:00", "5.00", "debit", "card", None, "posted", "a.csv", dt.datetime(2025, 1, 2))
    landed, shuffles = {"transactions": spark.createDataFrame([row], columns)}, []

    class Watched(TableStore):
        def _write(self, df, path, partition=None, in_place=None):
            if "/silver/transactions/" in path:
                plans = [x._jdf.queryExecution().executedPlan().toString() for x in (df, in_place) if x is not None]
                by_month = int(df is not None)  # the store brings these rows together by month
                shuffles.append(by_month + sum(plan.count("Exchange ") for plan in plans))
            super()._write(df, path, partition, in_place)

    for _ in range(2):
        batch = Batch(spark, Watched(spark, scratch), [TRANSACTIONS])
        batch.bronze(landed)
        batch.silver(landed)
    assert shuffles == [1, 1]
    assert batch.store.count(BRONZE, "transactions") == 2 and batch.store.count(SILVER, "transactions") == 1


def test_stable_partitions_skip_the_key_lookup(spark, scratch):
    import datetime as dt2

    from vaultline.plans.incremental import touched_partitions, month_of

    schema = "k string, ts timestamp"
    current = spark.createDataFrame([("a", dt2.datetime(2025, 1, 5))], schema)
    batch = spark.createDataFrame([("a", dt2.datetime(2025, 2, 5))], schema)
    assert touched_partitions(current, batch, ["k"], month_of("ts")) == ["2025-01", "2025-02"]
    assert touched_partitions(current, batch, ["k"], month_of("ts"), stable=True) == ["2025-02"]


def test_later_run_applies_only_new_extracts(spark, tiny):
    from vaultline.spec import CUSTOMERS

    landed = jobs.landed(spark, tiny, "customers")
    first = landed.where(F.col("landed_at") < dt.datetime(2025, 7, 15))
    store = new_store(spark, "test-new-extracts")
    Batch(spark, store, [CUSTOMERS]).bronze({"customers": first})
    Batch(spark, store, [CUSTOMERS]).silver({"customers": first})
    later = Batch(spark, store, [CUSTOMERS])
    later.bronze({"customers": landed})
    later.silver({"customers": landed})
    newest = landed.agg(F.max("landed_at")).first()[0]
    assert later.pending(CUSTOMERS, landed).agg(F.min("landed_at")).first()[0] > dt.datetime(2025, 7, 15)
    got = store.read(SILVER, "customers").drop("_silver_updated_ts")
    expected = jobs.silver(spark, tiny, "customers").drop("_silver_updated_ts")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert store.read(BRONZE, "customers").agg(F.min("_ingest_ts")).first()[0] == newest
    again = Batch(spark, store, [CUSTOMERS])
    assert again.pending(CUSTOMERS, landed) is None


def test_csv_files_with_other_headers_meet_by_column_name(spark, scratch):
    for name, text in (("a.csv", "txn_id,amount\nT1,5\n"), ("b.csv", "currency,amount,txn_id\nEUR,6,T2\n")):
        with open(f"{scratch}/{name}", "w") as out:
            out.write(text)
    rows = read_csv_landing(spark, scratch).select("txn_id", "amount", "currency", "file_name").collect()
    assert sorted(map(tuple, rows)) == [("T1", "5", None, "a.csv"), ("T2", "6", "EUR", "b.csv")]


def test_empty_feeds_still_have_their_tables(spark, scratch, tiny):
    feeds = {s.name: jobs.landed(spark, tiny, s.name).limit(0) for s in (CUSTOMERS, TRANSACTIONS)}
    store = TableStore(spark, scratch)
    batch = Batch(spark, store, [CUSTOMERS, TRANSACTIONS])
    batch.bronze(feeds)
    batch.silver(feeds)
    for layer in ("bronze", "silver"):
        for name in feeds:
            assert store.read(layer, name).count() == 0


def test_feed_that_was_empty_once_loads_later(spark, scratch, tiny):
    landed = jobs.landed(spark, tiny, "customers")
    store = TableStore(spark, scratch)
    for rows in (landed.limit(0), landed):
        batch = Batch(spark, store, [CUSTOMERS])
        batch.bronze({"customers": rows})
        batch.silver({"customers": rows})
    assert store.count(SILVER, "customers") == jobs.silver(spark, tiny, "customers").count()


def test_each_full_extract_is_landed_and_counted(spark, tiny, scratch):
    store = TableStore(spark, scratch)
    landed = jobs.landed(spark, tiny, "customers")
    report = Batch(spark, store, [CUSTOMERS]).bronze({"customers": landed})
    got = {(r["file_name"], r["landed_at"]): r["rows"] for r in report.collect()}
    assert got == {(r["file_name"], r["landed_at"]): r["count"] for r in landed.groupBy("file_name", "landed_at").count().collect()}
    versions = [spark.read.parquet(str(p)) for p in sorted(Path(scratch, "bronze/customers").iterdir())]
    times = [{r[0] for r in v.select("_ingest_ts").distinct().collect()} for v in versions]
    assert times == [{at} for _, at in sorted(got, key=lambda d: d[1])]


def test_files_follow_the_size_of_the_data(spark, tiny, scratch):
    """Rows of one month come from many tasks, yet share a file."""
    store = TableStore(spark, scratch)
    rows = jobs.silver(spark, tiny, "transactions").repartition(40)
    store.replace(rows, SILVER, "transactions", month_of("txn_ts"))
    months = len(store.partitions(SILVER, "transactions"))
    assert months == rows.select(month_of("txn_ts")).distinct().count()
    assert len(list(Path(scratch).rglob("*.parquet"))) == months


def test_columns_are_kept_with_the_table(spark, scratch):
    store = TableStore(spark, scratch)
    store.append(spark.createDataFrame([(1, "a")], "n int, t string"), SILVER, "t")
    store.append(spark.createDataFrame([("b", 2.5)], "t string, x double"), SILVER, "t")
    assert store.read(SILVER, "t").schema.simpleString() == "struct<n:int,t:string,x:double>"
    assert sorted(map(tuple, store.read(SILVER, "t").collect()), key=str) == [(1, "a", None), (None, "b", 2.5)]
    with pytest.raises(ValueError, match="column n is int, not string"):
        store.append(spark.createDataFrame([("1",)], "n string"), SILVER, "t")

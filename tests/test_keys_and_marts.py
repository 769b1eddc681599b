"""Newest-row dedupe, upsert semantics and the marts' edge cases on small hand-made frames."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vaultline.operators.keys import latest_per_key, newest_wins_merge, orphans, upsert
from vaultline.plans import marts
from vaultline.plans.silver import prepare
from vaultline.spec import CUSTOMERS

T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 7, 1)


def _cust(spark, rows):
    # Made-up customer rows for the test.
    schema = ("customer_id string, first_name string, last_name string, email string, state string, "
              "signup_date string, segment string, _source_file string, _source_system string, _ingest_ts timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def test_tie_survivor_independent_of_order(spark):
    rows = [("C1", "Ann", "Lee", "a@x", "NY", "2024-01-01", s, "f", "core_banking", T0)
            for s in ("Retail", "Premium", "Student", None)]
    winners = set()
    for seed in range(4):
        random.Random(seed).shuffle(rows)
        df = _cust(spark, rows).repartition(3)
        winners.add(latest_per_key(df, ["customer_id"]).first()["segment"])
    assert winners == {"Student"}


def test_newer_invalid_row_never_replaces_valid(spark):
    rows = [("C1", "Ann", "Lee", "a@x", "NY", "2024-01-01", "Retail", "f1", "core_banking", T0),
            ("C1", "Ann", "Lee", None, "NY", "2024-01-01", "Retail", "f2", "core_banking", T1)]
    batch = prepare(_cust(spark, rows), CUSTOMERS)
    assert [r["_source_file"] for r in batch.valid.collect()] == ["f1"]
    assert [r["_reject_reason"] for r in batch.rejected.collect()] == ["missing: email"]


def test_upsert_replaces_whole_rows_and_deletes_none(spark):
    old = spark.createDataFrame([("k1", "a", 1), ("k2", "b", 1)], "k string, v string, n int")
    new = spark.createDataFrame([("k1", None, 2), ("k3", "c", 2)], "k string, v string, n int")
    got = sorted(tuple(r) for r in upsert(old, new, ["k"]).collect())
    assert got == [("k1", None, 2), ("k2", "b", 1), ("k3", "c", 2)]


@settings(max_examples=15, deadline=None)
@given(st.permutations([0, 1, 2, 3]))
def test_newest_wins_merge_order_free(spark, order):
    batches = [
        [("k1", f"v{i}", dt.datetime(2025, 1, 1 + i)), (f"k{i + 2}", "x", dt.datetime(2025, 1, 1 + i))]
        for i in range(4)
    ]
    state = None
    for i in order:
        b = spark.createDataFrame(batches[i], "k string, v string, _ingest_ts timestamp_ntz")
        state = newest_wins_merge(state, b, ["k"])
    got = dict((r["k"], r["v"]) for r in state.collect())
    assert got["k1"] == "v3" and len(got) == 5


def test_orphans_include_null_keys(spark):
    child = spark.createDataFrame([("A1", "C1"), ("A2", "C9"), ("A3", None)], "account_id string, customer_id string")
    parent = spark.createDataFrame([("C1",)], "customer_id string")
    assert sorted(r["account_id"] for r in orphans(child, parent, "customer_id").collect()) == ["A2", "A3"]


def _txns(spark, rows):
    return spark.createDataFrame(
        rows, "txn_id string, account_id string, txn_ts timestamp, amount decimal(18,2), txn_type string, "
              "channel string, merchant_category string, status string")


def test_activity_window_is_inclusive_and_anchored_on_any_status(spark):
    anchor = dt.datetime(2025, 6, 30, 12, 0)
    rows = [
        ("T1", "A1", anchor, Decimal("5.00"), "debit", "card", None, "declined"),
        ("T2", "A1", anchor - dt.timedelta(days=90), Decimal("7.00"), "debit", "card", None, "posted"),
        ("T3", "A1", anchor - dt.timedelta(days=90, seconds=1), Decimal("9.00"), "debit", "card", None, "posted"),
        ("T4", "A9", anchor - dt.timedelta(days=1), Decimal("1.00"), "debit", "card", None, "posted"),
    ]
    accounts = spark.createDataFrame([("A1", "C1")], "account_id string, customer_id string")
    r = marts.activity_90d(_txns(spark, rows), accounts).collect()
    assert len(r) == 1
    assert (r[0]["customer_id"], r[0]["txn_count_90d"], r[0]["spend_90d"]) == ("C1", 1, Decimal("7.00"))


def test_daily_mart_without_posted_rows(spark):
    rows = [("T1", "A1", dt.datetime(2025, 1, 1, 9), Decimal("5.00"), "debit", "card", None, "declined")]
    r = marts.daily_transactions(_txns(spark, rows)).first()
    assert r["posted_amount"] == Decimal("0.00") and r["avg_ticket"] is None
    assert r["decline_rate_pct"] == Decimal("100.00")


def test_closed_account_counts_in_deposits_not_active(spark):
    acc = spark.createDataFrame([("A1", "C1", "Closed", Decimal("10.00")), ("A2", "C1", "Active", Decimal("5.00"))],
                                "account_id string, customer_id string, status string, balance decimal(18,2)")
    r = marts.account_rollup(acc).first()
    assert (r["accounts"], r["active_accounts"], r["total_balance"]) == (2, 1, Decimal("15.00"))


def test_loan_of_unknown_customer_in_portfolio_not_in_customer_view(spark):
    loans = spark.createDataFrame(
        [("L1", "C404", "Auto", Decimal("1000"), Decimal("5.00"), Decimal("900"), 0)],
        "loan_id string, customer_id string, product string, principal decimal(18,2), "
        "interest_rate decimal(5,2), outstanding_balance decimal(18,2), days_past_due int",
    )
    credit = spark.createDataFrame([], "customer_id string, report_date date, credit_score int, "
                                       "total_debt decimal(18,2), delinquencies_24m int")
    p = marts.loan_portfolio_risk(loans, credit).first()
    assert p["loans"] == 1 and p["avg_credit_score"] is None
    customers = spark.createDataFrame([("C1", "A", "B", "NY", "Retail", dt.date(2024, 1, 1))],
                                      "customer_id string, first_name string, last_name string, state string, "
                                      "segment string, signup_date date")
    accounts = spark.createDataFrame([], "account_id string, customer_id string, status string, balance decimal(18,2)")
    txns = _txns(spark, [])
    c = marts.customer_360(customers, accounts, txns, loans, credit).first()
    assert c["loans"] == 0 and c["loan_outstanding"] == Decimal("0.00") and c["risk_tier"] == "Low"
    assert c["last_txn_ts"] is None

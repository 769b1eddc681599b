"""Jobs over what changed between deliveries, against plain loops over the same cleaned rows."""

from __future__ import annotations

import datetime as dt
import os
import re
from bisect import bisect_left
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter

import pytest

from tests.conftest import canon
from vaultline import jobs
from vaultline.functions.business import delinquency_bucket
from vaultline.plans import history, incremental
from vaultline.plans.pipeline import SILVER, Batch
from vaultline.plans.repair import repair_rejected
from vaultline.spec import ACCOUNTS, CUSTOMERS, LOANS, TRANSACTIONS
from vaultline.workspace import new_store

CENT = Decimal("0.01")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def by_key(df, key):
    found = defaultdict(dict)
    for r in df.collect():
        found[r[key]][r["_ingest_ts"]] = r
    return {k: dict(sorted(v.items())) for k, v in found.items()}


def test_customer_history(spark, folder):
    names = ["first_name", "last_name", "email", "state", "signup_date", "segment"]
    want = []
    for key, extracts in by_key(jobs.valid_extracts(spark, folder, CUSTOMERS), "customer_id").items():
        versions = []
        for at, r in extracts.items():
            profile = tuple(r[n] for n in names)
            if not versions or versions[-1][1] != profile:
                versions.append((at, profile))
        ends = [at for at, _ in versions[1:]] + [None]
        want += [(key, at, end, *profile) for (at, profile), end in zip(versions, ends)]
    assert canon(jobs.customer_history(spark, folder).collect()) == canon(want)


def test_loan_roll_rates(spark, folder):
    times = sorted(r[0] for r in jobs.landed(spark, folder, "loans").select("landed_at").distinct().collect())
    then = dict(zip(times, times[1:]))
    extracts = jobs.valid_extracts(spark, folder, LOANS).withColumn("bucket", delinquency_bucket("days_past_due"))
    moves, every = defaultdict(list), defaultdict(int)
    for loans in by_key(extracts, "loan_id").values():
        for at, r in loans.items():
            if at in then:
                later = loans.get(then[at])
                moves[then[at], r["bucket"], later and later["bucket"]].append(r["outstanding_balance"])
                every[then[at], r["bucket"]] += 1
    want = []
    for key, balances in moves.items():
        known = [b for b in balances if b is not None]
        share = (Decimal(100 * len(balances)) / every[key[:2]]).quantize(CENT, ROUND_HALF_UP)
        want.append((*key, len(balances), sum(known) if known else None, share))
    assert canon(jobs.loan_roll_rates(spark, folder).collect()) == canon(want)


def test_account_balance_reconciliation(spark, folder):
    posted = defaultdict(list)
    for t in jobs.silver(spark, folder, "transactions").where("status = 'posted'").collect():
        if sign := {"credit": 1, "debit": -1}.get(t["txn_type"]):
            posted[t["account_id"]].append((t["txn_ts"].date(), sign * t["amount"]))
    want = []
    for key, extracts in by_key(jobs.valid_extracts(spark, folder, ACCOUNTS), "account_id").items():
        for (a, first), (b, last) in zip(list(extracts.items()), list(extracts.items())[1:]):
            net = sum((x for day, x in posted[key] if a.date() <= day < b.date()), Decimal("0.00"))
            known = None not in (first["balance"], last["balance"])
            want.append((key, b, first["balance"], last["balance"], net, last["balance"] - first["balance"] - net if known else None))
    assert canon(jobs.account_balance_reconciliation(spark, folder).collect()) == canon(want)


def alerts(rows, days, least, factor):
    found, accounts = [], defaultdict(list)
    for r in rows:
        if r["status"] == "posted" and r["txn_type"] == "debit":
            accounts[r["account_id"]].append(r)
    for some in accounts.values():
        some.sort(key=itemgetter("txn_ts"))
        times, amounts = [r["txn_ts"] for r in some], [r["amount"] for r in some]
        for r in some:
            base = amounts[bisect_left(times, r["txn_ts"] - dt.timedelta(days)) : bisect_left(times, r["txn_ts"])]
            if len(base) >= least and r["amount"] * len(base) > factor * sum(base):
                mean = (sum(base) / len(base)).quantize(CENT, ROUND_HALF_UP)
                copied = (r[c] for c in ("txn_id", "account_id", "txn_ts", "amount", "channel", "merchant_category"))
                found.append((*copied, len(base), mean))
    return found


@pytest.mark.parametrize("days, least, factor", [(90, 10, 10), (3, 2, 2)])
def test_unusual_spend(spark, folder, days, least, factor):
    silver = jobs.silver(spark, folder, "transactions")
    got = history.unusual_spend(silver, days, least, factor)
    assert canon(got.collect()) == canon(alerts(silver.collect(), days, least, factor))


def usual_time(text):
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y %H:%M") if re.fullmatch(r"\d\d/\d\d/\d{4} \d\d:\d\d", text or "") else None
    except ValueError:
        return None


def test_repair_rejected_transactions(spark, folder):
    plain = {r["txn_id"]: r for r in jobs.silver(spark, folder, "transactions").collect()}
    best = {}
    for r in jobs.landed(spark, folder, "transactions").collect():
        when, amount, names = usual_time(r["txn_ts"]), None, []
        if when:
            names.append("txn_ts")
        elif re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", r["txn_ts"] or ""):
            try:
                when = dt.datetime.fromisoformat(r["txn_ts"])
            except ValueError:
                pass
        if re.fullmatch(r"-?\d+(\.\d+)?", r["amount"] or ""):
            amount = Decimal(r["amount"])
        elif re.fullmatch(r"-?\$?\d+([.,]\d\d?)?", r["amount"] or ""):
            amount = Decimal(r["amount"].replace("$", "").replace(",", "."))
            names.append("amount")
        ids = [(r[c] or "").strip(" ") for c in ("txn_id", "account_id")]
        if names and all(ids) and when and amount is not None:
            best[r["txn_id"]] = max(best.get(r["txn_id"], (dt.datetime.min,)), (r["landed_at"], when, amount, ",".join(names)))
    want = [
        (key, when, amount, names)
        for key, (landed, when, amount, names) in best.items()
        if key not in plain or plain[key]["_ingest_ts"] < landed
    ]
    got = jobs.repair_rejected_transactions(spark, folder)
    assert want and canon(got.select("txn_id", "txn_ts", "amount", "repaired_columns").collect()) == canon(want)


@pytest.mark.parametrize("few_rows", [incremental.FEW_ROWS, 0])
def test_repair_leaves_months_without_repaired_rows_alone(spark, monkeypatch, few_rows):
    """The transactions are made up for the test; T2's amount is written in another format."""
    monkeypatch.setattr(incremental, "FEW_ROWS", few_rows)
    landed_at = dt.datetime(2025, 3, 1)
    rows = [
        (key, "A1", f"2025-0{month}-03 10:00:00", amount, "debit", "card", "fuel", "posted", None, "f.csv", landed_at)
        for key, month, amount in (("T1", 1, "1.00"), ("T2", 2, "$2.50"), ("T3", 2, "3.00"))
    ]
    text = "txn_id account_id txn_ts amount txn_type channel merchant_category status currency file_name".split()
    feeds = {"transactions": spark.createDataFrame(rows, ", ".join(f"{c} string" for c in text) + ", landed_at timestamp_ntz")}
    batch = Batch(spark, new_store(spark, "repair-test"), [TRANSACTIONS])
    batch.bronze(feeds)
    batch.silver(feeds)

    def files():
        return set(batch.store.read_partitions(SILVER, "transactions", ["2025-01"]).inputFiles())

    before = files()
    assert [r["txn_id"] for r in repair_rejected(batch.store, TRANSACTIONS).collect()] == ["T2"]
    amounts = {r["txn_id"]: str(r["amount"]) for r in batch.store.read(SILVER, "transactions").collect()}
    assert amounts == {"T1": "1.00", "T2": "2.50", "T3": "3.00"}
    assert files() == before


def test_dashboard_refresh(spark, tiny):
    got = {r["tile"]: (r["rows"], r["total"]) for r in jobs.dashboard_refresh(spark, tiny).collect()}
    kpi = jobs.kpi_summary(spark, tiny).first()
    watchlist = [r["loan_outstanding"] for r in jobs.high_risk_watchlist(spark, tiny).collect()]
    assert len(got) == 6
    assert got["kpi_summary"] == (1, kpi["total_deposits"])
    assert got["high_risk_watchlist"] == (len(watchlist), sum(watchlist))

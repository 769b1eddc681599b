"""Plan shape: no Python evaluation, pruned scans, and partial aggregation before key shuffles."""

from __future__ import annotations

import pytest

from vaultline import jobs
from vaultline.plans import marts
from vaultline.plans.silver import prepare
from vaultline.sources.landing import to_bronze
from vaultline.spec import TRANSACTIONS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["kpi_summary", "customer_activity_90d", "transactions_with_owner", "spend_by_segment_channel",
     "duplicate_key_report", "cast_failure_profile", "late_arrivals_report", "glossary_metrics"],
)
def test_no_python_evaluation(spark, tiny, name):
    plan = _plan(getattr(jobs, name)(spark, tiny))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(jobs.decline_rate_by_channel(spark, tiny))
    scans = [line for line in plan.split("\n") if "FileScan" in line and "raw_transactions" in line]
    assert scans
    # Silver does not carry currency, so no transaction scan reads it.
    assert all("currency" not in s for s in scans)


def test_newest_row_per_key_combines_before_the_shuffle(spark, tiny):
    plan = _plan(jobs.silver(spark, tiny, "transactions"))
    exchange_at = plan.find("Exchange hashpartitioning(txn_id")
    assert exchange_at >= 0
    assert "partial_max(struct(" in plan[exchange_at:]
    assert "Window" not in plan


def test_customer_view_drops_unused_activity_branch(spark, tiny):
    plan = _plan(jobs.kpi_summary(spark, tiny))
    assert "raw_transactions" not in plan


def test_validity_is_checked_in_compiled_code(spark, tiny):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else compiled steps are marked only while a query runs
    try:
        batch = prepare(to_bronze(jobs.landed(spark, tiny, "transactions"), TRANSACTIONS), TRANSACTIONS)
        for rows in (batch.valid, batch.rejected):
            assert "*(1) Filter" in _plan(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_repeated_accounts_are_never_sent_whole_to_every_task(spark, tiny):
    accounts, transactions = (jobs.silver(spark, tiny, name) for name in ("accounts", "transactions"))
    plan = _plan(marts.transactions_with_owner(transactions, accounts))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan

"""Gold marts and the per-customer rollups they are built from.

Every rollup aggregates its input to one row per customer *before* any join,
so joins see at most one row per key on each side and sums are never
multiplied. Transactions are aggregated per account first: the partial
(map-side) aggregate collapses even a very hot account to one row per task
before the shuffle, and the join to accounts then moves one row per account
instead of one per transaction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.business import (
    delinquency_bucket,
    risk_tier,
    share_pct,
)
from vaultline.operators.keys import latest_snapshot

MONEY_SUM = "decimal(28,2)"
ACCOUNT_SLICES = 16

CUSTOMER_360_COLUMNS = (
    "customer_id", "first_name", "last_name", "state", "segment", "signup_date",
    "accounts", "active_accounts", "total_balance", "txn_count_90d", "spend_90d", "last_txn_ts",
    "credit_score", "delinquencies_24m", "loans", "loan_outstanding", "max_days_past_due",
    "risk_tier", "_gold_updated_ts",
)


def run_time(ts: dt.datetime | None) -> Column:
    """One literal run time for every row a run writes; the current time if none is given."""
    return F.lit(ts).cast("timestamp") if ts is not None else F.current_timestamp()


def account_rollup(accounts: DataFrame) -> DataFrame:
    """Per owning customer id: accounts, accounts with status exactly 'Active', balance over all statuses."""
    return accounts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("status") == "Active").alias("active_accounts"),
        F.sum("balance").alias("total_balance"),
    )


def activity_anchor(transactions: DataFrame) -> Column:
    """The newest ``txn_ts`` of any status, as a scalar subquery evaluated once."""
    return transactions.agg(F.max("txn_ts")).scalar()


def activity_90d(transactions: DataFrame, accounts: DataFrame, days: int = 90) -> DataFrame:
    """Per customer, posted activity in the ``days`` before the newest transaction (inclusive).

    Rows whose account is unknown are dropped by the inner join.
    """
    anchor = activity_anchor(transactions)
    window = transactions.where(
        (F.col("status") == "posted")
        & (F.col("txn_ts") >= anchor - F.make_dt_interval(days=F.lit(days)))
    )
    per_account = window.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("txn_type") == "debit", F.col("amount")).otherwise(F.lit(0))).alias("spend"),
        F.max("txn_ts").alias("last_ts"),
    )
    owners = accounts.select("account_id", "customer_id")
    return (
        per_account.join(owners, "account_id", "inner")
        .groupBy("customer_id")
        .agg(
            F.sum("n").alias("txn_count_90d"),
            F.sum("spend").cast(MONEY_SUM).alias("spend_90d"),
            F.max("last_ts").alias("last_txn_ts"),
        )
    )


def loan_rollup(loans: DataFrame) -> DataFrame:
    """Per borrower id: loans, summed outstanding balance, worst days past due."""
    return loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("outstanding_balance").alias("loan_outstanding"),
        F.max("days_past_due").alias("max_days_past_due"),
    )


def latest_credit(credit: DataFrame) -> DataFrame:
    """Per customer, the report with the newest report_date."""
    return latest_snapshot(
        credit.select("customer_id", "report_date", "credit_score", "total_debt", "delinquencies_24m"),
        ["customer_id"],
        "report_date",
    )


def customer_360(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    loans: DataFrame,
    credit: DataFrame,
    run_ts: dt.datetime | None = None,
    days: int = 90,
) -> DataFrame:
    """One row per customer: profile, balances, 90-day activity, newest report, loans, risk tier."""
    acct = account_rollup(accounts)
    act = activity_90d(transactions, accounts, days)
    cred = latest_credit(credit).select("customer_id", "credit_score", "delinquencies_24m")
    loan = loan_rollup(loans)
    zero_money = F.lit(0).cast(MONEY_SUM)
    base = (
        customers.select("customer_id", "first_name", "last_name", "state", "segment", "signup_date")
        .join(acct, "customer_id", "left")
        .join(act, "customer_id", "left")
        .join(cred, "customer_id", "left")
        .join(loan, "customer_id", "left")
    )
    out = base.select(
        "customer_id", "first_name", "last_name", "state", "segment", "signup_date",
        F.coalesce("accounts", F.lit(0).cast("bigint")).alias("accounts"),
        F.coalesce("active_accounts", F.lit(0).cast("bigint")).alias("active_accounts"),
        F.coalesce("total_balance", zero_money).cast(MONEY_SUM).alias("total_balance"),
        F.coalesce("txn_count_90d", F.lit(0).cast("bigint")).alias("txn_count_90d"),
        F.coalesce("spend_90d", zero_money).cast(MONEY_SUM).alias("spend_90d"),
        F.col("last_txn_ts").cast("timestamp").alias("last_txn_ts"),
        "credit_score",
        "delinquencies_24m",
        F.coalesce("loans", F.lit(0).cast("bigint")).alias("loans"),
        F.coalesce("loan_outstanding", zero_money).cast(MONEY_SUM).alias("loan_outstanding"),
        F.coalesce("max_days_past_due", F.lit(0)).cast("int").alias("max_days_past_due"),
    )
    return out.withColumns(
        {
            "risk_tier": risk_tier("max_days_past_due", "credit_score"),
            "_gold_updated_ts": run_time(run_ts),
        }
    )


def daily_transactions(transactions: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Per calendar day, channel and type: volume, posted amount, average posted ticket, decline rate."""
    posted = F.col("status") == "posted"
    return (
        transactions.groupBy(
            F.to_date("txn_ts").alias("txn_date"),
            F.col("channel"),
            F.col("txn_type"),
        )
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum(F.when(posted, F.col("amount")).otherwise(F.lit(0))).alias("posted_amount"),
            F.avg(F.when(posted, F.col("amount"))).alias("avg_ticket"),
            share_pct(F.col("status") == "declined", 2).alias("decline_rate_pct"),
        )
        .withColumn("_gold_updated_ts", run_time(run_ts))
    )


def loans_with_score(loans: DataFrame, credit: DataFrame) -> DataFrame:
    """Each loan with its borrower's newest credit score, or NULL."""
    score = latest_credit(credit).select("customer_id", "credit_score")
    return loans.join(score, "customer_id", "left")


def loan_portfolio_risk(loans: DataFrame, credit: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Per product and delinquency bucket: count, principal, balance, mean rate and mean borrower score."""
    scored = loans_with_score(loans, credit)
    mean_rate = F.try_divide(F.sum("interest_rate"), F.count("interest_rate"))  # a decimal average is rounded already
    return (
        scored.groupBy(F.col("product"), delinquency_bucket("days_past_due").alias("delinquency_bucket"))
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum("principal").alias("principal"),
            F.sum("outstanding_balance").alias("outstanding_balance"),
            F.round(mean_rate, 2).cast("decimal(6,2)").alias("avg_interest_rate"),
            F.round(F.avg("credit_score"), 0).alias("avg_credit_score"),
        )
        .withColumn("_gold_updated_ts", run_time(run_ts))
    )


def transactions_with_owner(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every transaction of a known account with the account's owning customer_id.

    Accounts are few beside transactions, so each is repeated once per slice
    and a busy account's transactions spread over that many tasks. The two are
    merged: Spark sizes the accounts before they are repeated, and would send
    all the repeats through the driver.
    """
    owners = accounts.select("account_id", "customer_id", F.explode(F.sequence(F.lit(0), F.lit(ACCOUNT_SLICES - 1))).alias("slice"))
    sliced = transactions.withColumn("slice", F.pmod(F.hash("txn_id"), F.lit(ACCOUNT_SLICES)))
    return sliced.join(owners.hint("merge"), ["account_id", "slice"], "inner").select(
        "txn_id", "account_id", "customer_id", "txn_ts", "amount", "txn_type", "channel",
        "merchant_category", "status",
    )

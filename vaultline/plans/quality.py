"""Data-quality checks: one number per check, PASS when it is 0, and a gate that fails the job.

Each check is a single aggregate over one table (two for the row-count
match), so six checks cost six small jobs at most and none collects rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.operators.keys import orphans

UNIQUE_CUSTOMERS = "Silver customers have unique IDs"
UNIQUE_TRANSACTIONS = "Silver transactions have unique IDs"
ORPHAN_ACCOUNTS = "Every account belongs to a known customer"
NEGATIVE_AMOUNTS = "No negative transaction amounts"
SCORE_RANGE = "Credit scores between 300 and 850"
COUNT_MATCH = "Gold customer_360 matches Silver customer count"

REPORT_SCHEMA = "check string, failing_rows bigint, result string"


class QualityGateFailed(RuntimeError):
    """Raised after the report is written when at least one check failed."""

    def __init__(self, failed: list[str], report: DataFrame | None = None):
        self.failed = failed
        self.report = report
        super().__init__(f"the load broke {len(failed)} quality rules: {'; '.join(failed)}")


def check_row(name: str, failing: Column, source: DataFrame) -> DataFrame:
    """One report row from an aggregate ``failing`` over ``source``."""
    return source.agg(failing.cast("bigint").alias("failing_rows")).select(
        F.lit(name).alias("check"),
        F.col("failing_rows"),
        F.when(F.col("failing_rows") == 0, "PASS").otherwise("FAIL").alias("result"),
    )


def unique_key(table: DataFrame, key: str, name: str) -> DataFrame:
    """Rows minus distinct non-NULL keys: repeated and NULL keys both fail."""
    return check_row(name, F.count(F.lit(1)) - F.count_distinct(F.col(key)), table)


def referential(child: DataFrame, parent: DataFrame, key: str, name: str) -> DataFrame:
    """Child rows whose key is NULL or has no parent."""
    return check_row(name, F.count(F.lit(1)), orphans(child, parent, key))


def non_negative(table: DataFrame, column: str, name: str) -> DataFrame:
    """Rows whose value is below 0; NULL passes."""
    return check_row(name, F.count_if(F.col(column) < 0), table)


def in_range(table: DataFrame, column: str, low: int, high: int, name: str) -> DataFrame:
    """Rows outside [low, high]; NULL passes."""
    c = F.col(column)
    return check_row(name, F.count_if((c < low) | (c > high)), table)


def row_count_match(left: DataFrame, right: DataFrame, name: str) -> DataFrame:
    """Absolute difference of two row counts, each a scalar subquery."""
    diff = F.abs(left.agg(F.count(F.lit(1))).scalar() - right.agg(F.count(F.lit(1))).scalar())
    spark = left.sparkSession
    return check_row(name, F.first(diff), spark.range(1))


def dq_unique_customers(customers: DataFrame) -> DataFrame:
    return unique_key(customers, "customer_id", UNIQUE_CUSTOMERS)


def dq_unique_transactions(transactions: DataFrame) -> DataFrame:
    return unique_key(transactions, "txn_id", UNIQUE_TRANSACTIONS)


def dq_orphan_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    return referential(accounts, customers, "customer_id", ORPHAN_ACCOUNTS)


def dq_negative_amounts(transactions: DataFrame) -> DataFrame:
    return non_negative(transactions, "amount", NEGATIVE_AMOUNTS)


def dq_credit_score_range(credit: DataFrame, low: int = 300, high: int = 850) -> DataFrame:
    return in_range(credit, "credit_score", low, high, SCORE_RANGE)


def dq_customer_count_match(customer_360: DataFrame, customers: DataFrame) -> DataFrame:
    return row_count_match(customer_360, customers, COUNT_MATCH)


def standard_checks(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    credit: DataFrame,
    customer_360: DataFrame,
) -> list[DataFrame]:
    """The six checks run after each load, in report order."""
    return [
        dq_unique_customers(customers),
        dq_unique_transactions(transactions),
        dq_orphan_accounts(accounts, customers),
        dq_negative_amounts(transactions),
        dq_credit_score_range(credit),
        dq_customer_count_match(customer_360, customers),
    ]


def quality_report(checks: list[DataFrame]) -> DataFrame:
    """All check rows in one small frame."""
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def enforce(report: DataFrame, publish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Publish the report, then raise ``QualityGateFailed`` naming every failed check.

    ``publish`` writes the report and returns it as stored; the outcome is
    read from that stored copy, whose size is the number of checks.
    """
    stored = publish(report) if publish is not None else report
    failed = [r["check"] for r in stored.where(F.col("result") == "FAIL").select("check").collect()]
    if failed:
        raise QualityGateFailed(failed, stored)
    return stored

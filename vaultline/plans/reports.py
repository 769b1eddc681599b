"""Dashboard tiles and business-glossary questions over the gold marts.

Each report is a function of the mart(s) it reads. Marts are small
summaries (one row per customer, per day/channel/type, or per
product/bucket), so these are single aggregations; the customer view is the
only one that grows with the customer base and every report over it is a
plain grouped aggregate with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.business import DELINQUENT_BUCKETS, SEVERE_BUCKET, share_pct, weighted_rate
from vaultline.plans.marts import MONEY_SUM

TOTAL_SUM = "decimal(38,2)"


# -- dashboard tiles -------------------------------------------------------------------------

def kpi_summary(customer_360: DataFrame) -> DataFrame:
    """Customers, deposits, loan book of known customers and the high-risk share (1 place)."""
    return customer_360.agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_balance").cast(TOTAL_SUM).alias("total_deposits"),
        F.sum("loan_outstanding").cast(TOTAL_SUM).alias("loan_book"),
        share_pct(F.col("risk_tier") == "High", 1).alias("high_risk_pct"),
    )


def monthly_spend_by_channel(daily: DataFrame) -> DataFrame:
    """Posted debit spend per month (a timestamp at the month's start) and channel."""
    return (
        daily.where(F.col("txn_type") == "debit")
        .groupBy(F.date_trunc("month", F.col("txn_date")).alias("month"), F.col("channel"))
        .agg(F.sum("posted_amount").cast(TOTAL_SUM).alias("spend"))
        .orderBy(F.col("month").asc_nulls_first(), F.col("channel").asc_nulls_first())
    )


def _weighted_by(daily: DataFrame, *keys) -> DataFrame:
    return daily.groupBy(*keys).agg(
        F.sum("txn_count").alias("transactions"),
        weighted_rate("decline_rate_pct", "txn_count", 2).cast("decimal(38,2)").alias("decline_rate_pct"),
    )


def decline_rate_by_channel(daily: DataFrame) -> DataFrame:
    """Transactions and count-weighted decline rate per channel, highest rate first."""
    return _weighted_by(daily, "channel").orderBy(F.col("decline_rate_pct").desc_nulls_last(), F.col("channel"))


def loan_exposure(portfolio: DataFrame) -> DataFrame:
    """Count, balance and mean score per product and bucket, sorted for the exposure table."""
    return portfolio.select(
        "product", "delinquency_bucket", "loans", "outstanding_balance", "avg_credit_score"
    ).orderBy(F.col("product").asc_nulls_first(), F.col("delinquency_bucket").asc_nulls_first())


def risk_by_segment(customer_360: DataFrame) -> DataFrame:
    """Customers and whole-number mean score per segment and risk tier."""
    return (
        customer_360.groupBy("segment", "risk_tier")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.round(F.avg("credit_score"), 0).alias("avg_credit_score"),
        )
        .orderBy(F.col("segment").asc_nulls_first(), F.col("risk_tier").asc_nulls_first())
    )


def top_by_exposure(customer_360: DataFrame, k: int) -> DataFrame:
    """The k rows with the largest loan_outstanding; ties at the cut fall to the lowest ids."""
    return customer_360.orderBy(F.col("loan_outstanding").desc_nulls_last(), F.col("customer_id")).limit(k)


def high_risk_watchlist(customer_360: DataFrame, k: int = 20) -> DataFrame:
    """The k high-tier customers with the largest loan exposure."""
    rows = top_by_exposure(customer_360.where(F.col("risk_tier") == "High"), k)
    return rows.select(
        "customer_id", "first_name", "last_name", "segment", "credit_score", "loan_outstanding",
        "max_days_past_due",
    )


# -- business glossary ---------------------------------------------------------------------

def glossary_metrics(customer_360: DataFrame, portfolio: DataFrame, daily: DataFrame) -> DataFrame:
    """The glossary's named metrics in one row, one aggregate per mart."""
    delinquent = F.col("delinquency_bucket").isin(*DELINQUENT_BUCKETS)
    metrics = [
        customer_360.agg(F.sum("total_balance").cast(TOTAL_SUM)).scalar().alias("deposits"),
        portfolio.agg(F.sum("outstanding_balance").cast(TOTAL_SUM)).scalar().alias("loan_book"),
        portfolio.agg(F.sum(F.when(delinquent, F.col("outstanding_balance"))).cast(TOTAL_SUM))
        .scalar()
        .alias("delinquent_balance"),
        customer_360.agg(F.count_if(F.col("risk_tier") == "High")).scalar().alias("high_risk_customers"),
        daily.agg(F.sum(F.when(F.col("txn_type") == "debit", F.col("posted_amount"))).cast(TOTAL_SUM))
        .scalar()
        .alias("spend"),
    ]
    # Each metric is an uncorrelated scalar subquery over its mart, evaluated once.
    return customer_360.sparkSession.range(1).select(*metrics)


def loan_book_by_product(portfolio: DataFrame) -> DataFrame:
    """Loan book per product (level 'product') plus the all-products total (level 'total')."""
    return (
        portfolio.rollup("product")
        .agg(
            F.sum("outstanding_balance").cast(TOTAL_SUM).alias("loan_book"),
            F.grouping("product").alias("_g"),
        )
        .select(
            F.when(F.col("_g") == 1, "total").otherwise("product").alias("level"),
            "product",
            "loan_book",
        )
    )


def high_risk_by_segment(customer_360: DataFrame) -> DataFrame:
    """High-tier customers per segment, 0 for segments with none."""
    return customer_360.groupBy("segment").agg(
        F.count_if(F.col("risk_tier") == "High").alias("high_risk_customers")
    )


def top_decline_channel(daily: DataFrame, year: int) -> DataFrame:
    """The channel with the highest count-weighted decline rate in ``year``; no row if none."""
    in_year = daily.where(
        (F.col("txn_date") >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
        & (F.col("txn_date") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))
    )
    return (
        _weighted_by(in_year, "channel")
        .orderBy(F.col("decline_rate_pct").desc_nulls_last(), F.col("transactions").desc(), F.col("channel"))
        .limit(1)
    )


def monthly_channel_spend(daily: DataFrame, year: int, channel: str = "card") -> DataFrame:
    """Posted debit spend per month (first day, as a date) for one channel and year."""
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    end = F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    return (
        daily.where(
            (F.col("channel") == channel)
            & (F.col("txn_type") == "debit")
            & (F.col("txn_date") >= start)
            & (F.col("txn_date") < end)
        )
        .groupBy(F.trunc("txn_date", "month").alias("month"))
        .agg(F.sum("posted_amount").cast(TOTAL_SUM).alias("spend"))
        .orderBy("month")
    )


def top_delinquent_customers(customer_360: DataFrame, days: int = 90, k: int = 10) -> DataFrame:
    """The k customers with the largest loan exposure among those at least ``days`` past due."""
    rows = top_by_exposure(customer_360.where(F.col("max_days_past_due") >= days), k)
    return rows.select(
        "customer_id", "first_name", "last_name", "segment", "loan_outstanding", "max_days_past_due"
    )


def delinquent_share(portfolio: DataFrame) -> DataFrame:
    """Per product: loan book, delinquent balance (30+ days) and its share in percent (1 place)."""
    agg = portfolio.groupBy("product").agg(
        F.sum("outstanding_balance").cast(TOTAL_SUM).alias("loan_book"),
        F.coalesce(
            F.sum(F.when(F.col("delinquency_bucket").isin(*DELINQUENT_BUCKETS), F.col("outstanding_balance"))),
            F.lit(0),
        )
        .cast(TOTAL_SUM)
        .alias("delinquent_balance"),
    )
    pct = F.when(
        F.col("loan_book") != 0,
        F.round(F.try_divide(F.col("delinquent_balance") * F.lit(100), F.col("loan_book")), 1),
    )
    return agg.withColumn("delinquent_pct", pct.cast("decimal(38,1)"))


def deposits_by_segment(customer_360: DataFrame) -> DataFrame:
    """Deposits per segment, largest first (dormant and closed accounts included)."""
    return (
        customer_360.groupBy("segment")
        .agg(F.sum("total_balance").cast(TOTAL_SUM).alias("deposits"))
        .orderBy(F.col("deposits").desc_nulls_last(), F.col("segment").asc_nulls_first())
    )


def severe_delinquency_exposure(portfolio: DataFrame) -> DataFrame:
    """Per product: loans and balance in the 90+ bucket (which holds unknown days past due too)."""
    severe = F.col("delinquency_bucket") == SEVERE_BUCKET
    return portfolio.groupBy("product").agg(
        F.coalesce(F.sum(F.when(severe, F.col("loans"))), F.lit(0)).cast("bigint").alias("loans_90_plus"),
        F.coalesce(F.sum(F.when(severe, F.col("outstanding_balance"))), F.lit(0))
        .cast(TOTAL_SUM)
        .alias("exposure_90_plus"),
    )


# -- further views -----------------------------------------------------------------------------

def deposits_by_account_status(accounts: DataFrame) -> DataFrame:
    """Accounts and balance per status as written, so dormant and closed deposits show."""
    return accounts.groupBy("status").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("balance").cast(MONEY_SUM).alias("balance"),
    )


def monthly_decline_rate_by_channel(daily: DataFrame) -> DataFrame:
    """Per month (first day, as a date) and channel: transactions and count-weighted decline rate."""
    return _weighted_by(daily, F.trunc("txn_date", "month").alias("month"), F.col("channel")).orderBy(
        F.col("month").asc_nulls_first(), F.col("channel").asc_nulls_first()
    )


def risk_by_state(customer_360: DataFrame) -> DataFrame:
    """Customers, deposits and loan exposure per state and risk tier."""
    return customer_360.groupBy("state", "risk_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_balance").cast(TOTAL_SUM).alias("deposits"),
        F.sum("loan_outstanding").cast(TOTAL_SUM).alias("loan_outstanding"),
    )


def segment_loan_exposure(customer_360: DataFrame) -> DataFrame:
    """Customers, borrowers, loans and exposure per segment and risk tier."""
    return customer_360.groupBy("segment", "risk_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("loans") > 0).alias("borrowers"),
        F.sum("loans").cast("bigint").alias("loans"),
        F.sum("loan_outstanding").cast(TOTAL_SUM).alias("loan_outstanding"),
    )


def spend_by_segment_channel(transactions: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """All-time posted debit spend and count per customer segment and channel.

    Transactions are first summed per (account, channel), so the joins to
    accounts and customers carry one row per account and channel, however
    hot an account is.
    """
    per_account = (
        transactions.where((F.col("status") == "posted") & (F.col("txn_type") == "debit"))
        .groupBy("account_id", "channel")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    )
    owners = accounts.select("account_id", "customer_id")
    segments = customers.select("customer_id", "segment")
    return (
        per_account.join(owners, "account_id", "inner")
        .join(segments, "customer_id", "inner")
        .groupBy("segment", "channel")
        .agg(F.sum("n").alias("txn_count"), F.sum("amt").cast(MONEY_SUM).alias("spend"))
    )


# -- operations views over the landed feeds -------------------------------------------------------

def delivery_reconciliation(cleaned: DataFrame, valid: Column, keys: list[str], source: str) -> DataFrame:
    """Per delivery: rows landed, rows that pass validation, rows rejected, distinct valid keys.

    ``cleaned`` holds cleaned and typed rows with ``_source_file`` and
    ``_ingest_ts``. Rows are grouped by delivery and key first (rejected rows
    share one NULL key per delivery), combining map-side, and the keys of each
    delivery are counted from that; no row is expanded for the distinct count.
    """
    key = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
    delivery = [F.col("_source_file").alias("file_name"), F.col("_ingest_ts").alias("landed_at")]
    per_key = cleaned.groupBy(*delivery, F.when(valid, key).alias("_key")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(valid).alias("good")
    )
    return per_key.groupBy("file_name", "landed_at").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("good").cast("bigint").alias("valid_rows"),
        (F.sum("n") - F.sum("good")).cast("bigint").alias("rejected_rows"),
        F.count("_key").alias("distinct_valid_keys"),
    ).select(F.lit(source).alias("source"), "*")


def segment_migration(customers_by_extract: DataFrame) -> DataFrame:
    """Customers moving between segments from one extract to the next.

    ``customers_by_extract`` holds one valid row per customer and extract
    (``customer_id``, ``segment``, ``_ingest_ts``). Each customer's rows are
    ordered by extract time within the customer's own window partition, so
    the work spreads over customers. One row per (extract, from, to) with the
    number of customers whose segment changed.
    """
    w = Window.partitionBy("customer_id").orderBy("_ingest_ts")
    moves = customers_by_extract.select(
        "customer_id",
        F.col("_ingest_ts").alias("landed_at"),
        F.lag("segment").over(w).alias("from_segment"),
        F.col("segment").alias("to_segment"),
        F.lag("_ingest_ts").over(w).alias("_prev"),
    ).where(F.col("_prev").isNotNull() & ~F.col("from_segment").eqNullSafe(F.col("to_segment")))
    return moves.groupBy("landed_at", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))

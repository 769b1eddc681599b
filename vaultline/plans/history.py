"""What changed between deliveries: profile versions, loan roll rates, balances against postings, unusual spend.

The first three take ``extracts``: at most one valid row per key and delivery,
with the delivery's landing time in ``_ingest_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.business import delinquency_bucket
from vaultline.sources.landing import INGEST_TS, LANDED_AT

_DAY = 86_400_000_000  # microseconds


def versions(extracts: DataFrame, key: str, profile: list[str]) -> DataFrame:
    """Each version of a key's ``profile`` with the time it was valid; the last one's ``valid_to`` is NULL.

    A delivery without the key leaves its version open. NULLs compare as equal.
    """
    in_order = Window.partitionBy(key).orderBy(INGEST_TS)
    now = F.struct(*profile)
    opened = extracts.withColumn("same", now.eqNullSafe(F.lag(now).over(in_order))).where("not same")
    return opened.select(
        key, F.col(INGEST_TS).alias("valid_from"), F.lead(INGEST_TS).over(in_order).alias("valid_to"), *profile
    )


def loan_roll_rates(extracts: DataFrame, landed: DataFrame) -> DataFrame:
    """Loans and balance moving between delinquency buckets from each delivery to the next.

    ``landed`` names all deliveries, also those without a valid loan.
    ``to_bucket`` is NULL for loans that the next delivery lacks.
    """
    times = landed.select(F.col(LANDED_AT).cast("timestamp_ntz").alias(INGEST_TS)).distinct()
    steps = times.withColumn(LANDED_AT, F.lead(INGEST_TS).over(Window.orderBy(INGEST_TS)))  # a row per delivery
    by_loan = Window.partitionBy("loan_id").orderBy(INGEST_TS)
    moves = (
        extracts.withColumn("from_bucket", delinquency_bucket("days_past_due"))
        .withColumn("next", F.lead(F.struct(F.col(INGEST_TS).alias("at"), "from_bucket")).over(by_loan))
        .join(steps.where(F.col(LANDED_AT).isNotNull()), INGEST_TS)
        .withColumn("to_bucket", F.when(F.col("next.at") == F.col(LANDED_AT), F.col("next.from_bucket")))
    )
    counted = moves.groupBy(LANDED_AT, "from_bucket", "to_bucket").agg(
        F.count("*").alias("loans"), F.sum("outstanding_balance").alias("balance")
    )
    every = F.sum("loans").over(Window.partitionBy(LANDED_AT, "from_bucket"))
    # Whole numbers keep the rounding half up exact: hundredths of a percent, plus a half.
    hundredths = counted.withColumn("every", every).withColumn("pct", F.expr("(20000 * loans + every) div (2 * every)"))
    return hundredths.select(
        LANDED_AT, "from_bucket", "to_bucket", "loans", "balance",
        (F.col("pct").cast("decimal(7,0)") / 100).cast("decimal(5,2)").alias("loans_pct"),
    )


def balance_reconciliation(extracts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per account and delivery after its first: the balance change against what was posted in between.

    Postings count from the opening delivery's date up to the day before the
    closing one's. They are summed per account and day first, so a busy account
    brings one row a day to the running total that the deliveries read.
    """
    sign = F.when(F.col("txn_type") == "credit", 1).when(F.col("txn_type") == "debit", -1)
    posted = transactions.where(F.col("status") == "posted").groupBy("account_id", F.to_date("txn_ts").alias("day"))
    daily = posted.agg(F.sum(F.col("amount") * sign).cast("decimal(28,2)").alias("net"))
    stated = extracts.select("account_id", F.to_date(INGEST_TS).alias("day"), F.col(INGEST_TS).alias(LANDED_AT), "balance")
    # On its landing day a delivery comes before that day's postings.
    earlier = Window.partitionBy("account_id").orderBy("day", F.col(LANDED_AT).asc_nulls_last())
    running = stated.unionByName(daily, allowMissingColumns=True).withColumn(
        "posted", F.coalesce(F.sum("net").over(earlier.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    )
    by_delivery = Window.partitionBy("account_id").orderBy(LANDED_AT)
    spans = running.where(F.col(LANDED_AT).isNotNull()).select(
        "account_id",
        LANDED_AT,
        F.lag(LANDED_AT).over(by_delivery).alias("opened"),
        F.lag("balance").over(by_delivery).alias("opening_balance"),
        F.col("balance").alias("closing_balance"),
        (F.col("posted") - F.lag("posted").over(by_delivery)).cast("decimal(28,2)").alias("posted_net"),
    )
    difference = F.col("closing_balance") - F.col("opening_balance") - F.col("posted_net")
    return spans.where("opened IS NOT NULL").drop("opened").withColumn("difference", difference.cast("decimal(38,2)"))


def unusual_spend(transactions: DataFrame, days: int = 90, least_rows: int = 10, factor: int = 10) -> DataFrame:
    """Posted debits over ``factor`` times the mean of the account's debits in the ``days`` before.

    The baseline is the account's running total just before the debit, less that
    of ``days`` earlier. Running totals are built within each account and day,
    then over an account's days, so even the busiest account spreads over tasks.
    """
    clock = F.unix_micros(F.from_utc_timestamp("txn_ts", F.current_timezone()))  # wall-clock time, whatever the zone
    debits = transactions.where("status = 'posted' AND txn_type = 'debit'").select(
        "account_id", clock.alias("at"), "amount",
        F.struct("txn_id", "txn_ts", "amount", "channel", "merchant_category").alias("row"),
    )
    start = debits.select("account_id", (F.col("at") - days * _DAY).alias("at"), F.col("row.txn_id"), F.lit(-1).alias("sign"))
    own = debits.select("account_id", "at", "amount", "row", F.col("row.txn_id"), F.lit(1).alias("sign"))
    points = own.unionByName(start, allowMissingColumns=True).withColumn("day", F.floor(F.col("at") / _DAY))

    before = Window.partitionBy("account_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    in_day = points.withColumns({"spent": F.sum("amount").over(before), "n": F.count("amount").over(before)})
    earlier = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = points.groupBy("account_id", "day").agg(F.sum("amount").alias("sum"), F.count("amount").alias("count"))
    so_far = by_day.select(
        "account_id", "day", F.sum("sum").over(earlier).alias("spent_before"), F.sum("count").over(earlier).alias("n_before")
    )

    def total(a: str, b: str):
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    baseline = in_day.join(so_far, ["account_id", "day"]).groupBy("account_id", "txn_id").agg(
        F.max("row").alias("row"),
        F.sum(F.col("sign") * total("n", "n_before")).alias("baseline_count"),
        F.sum(F.col("sign") * total("spent", "spent_before").cast("decimal(27,2)")).cast("decimal(27,2)").alias("spent"),
    )
    size = F.col("baseline_count").cast("decimal(18,0)")
    far_above = (F.col("baseline_count") >= least_rows) & (F.col("row.amount") * size > F.col("spent") * factor)
    return baseline.where(far_above).select(
        "txn_id", "account_id", "row.txn_ts", "row.amount", "row.channel", "row.merchant_category", "baseline_count",
        F.round(F.col("spent") / size, 2).cast("decimal(18,2)").alias("baseline_avg"),
    )

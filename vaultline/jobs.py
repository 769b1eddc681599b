"""Runnable jobs over a folder of landed feed tables.

Every job takes a ``SparkSession`` and the folder that holds the landed feed
tables (Parquet, one per feed: ``raw_customers``, ``raw_accounts``,
``raw_transactions``, ``raw_loans``, ``raw_credit_reports`` and the database
extract ``raw_branches``) and returns a DataFrame.

Jobs that the business defines as *writing* tables (bronze, silver,
quarantine, gold, the quality report, the nightly run) run the batch in
``vaultline.plans.pipeline`` against a fresh table store under the session's
``spark.checkpoint.dir`` and return what they wrote, read back from storage.
Reports over the marts build the same silver and gold results as one lazy
plan straight from the landed tables, so Catalyst prunes every column and
feed the report does not need.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import profiling
from vaultline.operators.cleansing import clean, may_enter
from vaultline.operators.keys import orphans
from vaultline.plans import history, marts, quality, reports
from vaultline.plans.dashboard import refresh_dashboard
from vaultline.plans.erasure import erase_customers
from vaultline.plans.pipeline import BRONZE, GOLD, MARTS, SILVER, Batch, quarantine_name, table_feed_run
from vaultline.plans.repair import repair_rejected
from vaultline.plans.sharing import SHARED, share
from vaultline.plans.silver import prepare, quarantine_state, silver_state
from vaultline.plans.withdrawal import withdraw
from vaultline.sources.landing import INGEST_TS, SOURCE_FILE, latest_delivery, read_csv_landing, to_bronze
from vaultline.spec import (
    ACCOUNTS,
    BRANCHES,
    BY_NAME,
    CREDIT_BUREAU,
    CUSTOMERS,
    FILE_FEEDS,
    LOANS,
    TRANSACTIONS,
    SourceSpec,
)
from vaultline.streaming.replay import replay_deliveries, watermark_load
from vaultline.synth.defects import as_landed_text, plant_defects, write_landing_csv
from vaultline.synth.feeds import generate_feeds, profile_feeds
from vaultline.workspace import new_store

# Landed table per feed.
LANDED_TABLES = {
    "customers": "raw_customers",
    "accounts": "raw_accounts",
    "transactions": "raw_transactions",
    "loans": "raw_loans",
    "credit_bureau": "raw_credit_reports",
    "branches": "raw_branches",
}

# Parameters of the standing reports.
REPORT_YEAR = 2025
CARD_CHANNEL = "card"
DELINQUENT_DAYS = 90
TOP_K_DELINQUENT = 10
WATCHLIST_K = 20
LATE_HOURS = 48
# Deliveries applied per committed step of the ordered replay, and the
# look-back behind the high-water mark of the watermark load.
REPLAY_STEP = 32
WATERMARK_LOOKBACK = dt.timedelta(days=30)
# Deliveries of so many days before the newest landing date are withdrawn, and
# the stand-in for the secret that a caller gives to the shareable copy.
WITHDRAWN_DAYS = 7
EXAMPLE_SECRET = "example-secret"
# Synthetic feeds: size relative to the profiled feeds, and the seed.
SYNTH_SCALE = 1.0
SYNTH_SEED = 42
SYNTH_DEFECT_RATE = 0.002


def landed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """The landed rows of one feed: its text columns plus file_name and landed_at."""
    return spark.read.parquet(f"{folder}/{LANDED_TABLES[feed]}.parquet")


def landed_feeds(spark: SparkSession, folder: str, specs=FILE_FEEDS) -> dict[str, DataFrame]:
    """Landed rows of each given feed, keyed by feed name."""
    return {s.name: landed(spark, folder, s.name) for s in specs}


# -- lazy silver and gold views -------------------------------------------------------------

def silver(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Silver state of one feed after all its deliveries, as a lazy plan (nothing written)."""
    return silver_state(landed(spark, folder, feed), BY_NAME[feed])


def customer_360_view(spark: SparkSession, folder: str) -> DataFrame:
    """The customer view built from lazily derived silver feeds, for reports."""
    feeds = [silver(spark, folder, n) for n in ("customers", "accounts", "transactions", "loans", "credit_bureau")]
    return marts.customer_360(*feeds)


def daily_view(spark: SparkSession, folder: str) -> DataFrame:
    """The daily transaction mart built from lazily derived silver transactions, for reports."""
    return marts.daily_transactions(silver(spark, folder, "transactions"))


def portfolio_view(spark: SparkSession, folder: str) -> DataFrame:
    """The loan portfolio mart built from lazily derived silver loans and reports, for reports."""
    return marts.loan_portfolio_risk(silver(spark, folder, "loans"), silver(spark, folder, "credit_bureau"))


# -- bronze ---------------------------------------------------------------------------------

def bronze_ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Land every delivery of the five file feeds; one row per delivery with its row count."""
    batch = Batch(spark, new_store(spark, "bronze-ingest"))
    return batch.bronze(landed_feeds(spark, folder))


def bronze_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze transactions after every daily delivery was appended."""
    batch = Batch(spark, new_store(spark, "bronze-transactions"), [TRANSACTIONS])
    batch.bronze(landed_feeds(spark, folder, [TRANSACTIONS]))
    return batch.store.read(BRONZE, "transactions")


def bronze_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze customers after the newest full extract replaced it."""
    batch = Batch(spark, new_store(spark, "bronze-customers"), [CUSTOMERS])
    batch.bronze(landed_feeds(spark, folder, [CUSTOMERS]))
    return batch.store.read(BRONZE, "customers")


def _branch_table(spark: SparkSession, folder: str):
    # The landed extract stands in for the database table; with a live database,
    # pass ``vaultline.sources.jdbc.read_jdbc_table`` with the caller's credentials.
    return lambda: landed(spark, folder, "branches")


def branches_jdbc_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of the branch table into bronze with its native types and lineage."""
    store = new_store(spark, "branches")
    table_feed_run(store, replace(BRANCHES, enabled=True), _branch_table(spark, folder), _now())
    return store.read(BRONZE, "branches")


def silver_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Branches cleaned, validated and upserted into silver, one row per branch."""
    store = new_store(spark, "branches")
    return table_feed_run(store, replace(BRANCHES, enabled=True), _branch_table(spark, folder), _now())


# -- silver ---------------------------------------------------------------------------------

def _silver_job(spark: SparkSession, folder: str, spec: SourceSpec, quarantine: bool = False) -> DataFrame:
    batch = Batch(spark, new_store(spark, f"silver-{spec.name}"), [spec])
    feeds = landed_feeds(spark, folder, [spec])
    batch.bronze(feeds)
    batch.silver(feeds)
    return batch.store.read(SILVER, quarantine_name(spec.name) if quarantine else spec.name)


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers after every extract: newest valid row per customer, written to silver."""
    return _silver_job(spark, folder, CUSTOMERS)


def silver_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Silver accounts after every extract: newest valid row per account, orphans kept."""
    return _silver_job(spark, folder, ACCOUNTS)


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Silver transactions over all appended deliveries: newest valid row per transaction."""
    return _silver_job(spark, folder, TRANSACTIONS)


def silver_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Silver loans after every extract: newest valid row per loan."""
    return _silver_job(spark, folder, LOANS)


def silver_credit_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Silver bureau reports: newest valid row per customer and report date."""
    return _silver_job(spark, folder, CREDIT_BUREAU)


def quarantine_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows the newest silver run rejected, typed, with the reason."""
    return _silver_job(spark, folder, CUSTOMERS, quarantine=True)


def quarantine_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows the newest silver run rejected, typed, with the reason."""
    return _silver_job(spark, folder, ACCOUNTS, quarantine=True)


def quarantine_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction rows rejected over all of bronze, repeats kept, with the reason."""
    return _silver_job(spark, folder, TRANSACTIONS, quarantine=True)


def quarantine_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Loan rows the newest silver run rejected, typed, with the reason."""
    return _silver_job(spark, folder, LOANS, quarantine=True)


def quarantine_credit_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Bureau rows the newest silver run rejected, typed, with the reason."""
    return _silver_job(spark, folder, CREDIT_BUREAU, quarantine=True)


def silver_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, upserted and quarantined by the newest silver run of each feed."""
    batch = Batch(spark, new_store(spark, "silver-run"))
    feeds = landed_feeds(spark, folder)
    batch.bronze(feeds)
    return batch.silver(feeds)


def quarantine_preview(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """The rejects the next silver run would quarantine, without writing anything."""
    return quarantine_state(landed(spark, folder, feed), BY_NAME[feed])


# -- gold -----------------------------------------------------------------------------------

def _gold_job(spark: SparkSession, folder: str, label: str, specs, mart_names) -> Batch:
    batch = Batch(spark, new_store(spark, label), specs)
    feeds = landed_feeds(spark, folder, specs)
    batch.bronze(feeds)
    batch.silver(feeds)
    batch.gold(mart_names)
    return batch


def gold_customer_360(spark: SparkSession, folder: str) -> DataFrame:
    """The customer view rebuilt through bronze and silver and written to gold."""
    batch = _gold_job(spark, folder, "gold-customer-360", FILE_FEEDS, ["customer_360"])
    return batch.store.read(GOLD, "customer_360")


def gold_daily_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The daily transaction mart rebuilt through bronze and silver and written to gold."""
    batch = _gold_job(spark, folder, "gold-daily", [TRANSACTIONS], ["daily_transactions"])
    return batch.store.read(GOLD, "daily_transactions")


def gold_loan_portfolio_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The loan portfolio mart rebuilt through bronze and silver and written to gold."""
    batch = _gold_job(spark, folder, "gold-loans", [LOANS, CREDIT_BUREAU], ["loan_portfolio_risk"])
    return batch.store.read(GOLD, "loan_portfolio_risk")


def gold_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the three marts in one run and report each one's row count."""
    batch = Batch(spark, new_store(spark, "gold-run"))
    feeds = landed_feeds(spark, folder)
    batch.bronze(feeds)
    batch.silver(feeds)
    return batch.gold()


# -- rollups and views over silver -------------------------------------------------------------

def latest_credit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's newest valid bureau report."""
    return marts.latest_credit(silver(spark, folder, "credit_bureau"))


def customer_account_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts, active accounts and balance per owning customer id."""
    return marts.account_rollup(silver(spark, folder, "accounts"))


def customer_activity_90d(spark: SparkSession, folder: str) -> DataFrame:
    """Posted activity in the 90 days before the newest transaction, per customer."""
    return marts.activity_90d(silver(spark, folder, "transactions"), silver(spark, folder, "accounts"))


def customer_loan_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Loans, outstanding balance and worst days past due per borrower id."""
    return marts.loan_rollup(silver(spark, folder, "loans"))


def transactions_with_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Silver transactions of known accounts with the owning customer id."""
    return marts.transactions_with_owner(silver(spark, folder, "transactions"), silver(spark, folder, "accounts"))


def orphan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Silver accounts whose customer id is missing or unknown to silver customers."""
    accounts = silver(spark, folder, "accounts")
    return orphans(accounts, silver(spark, folder, "customers"), "customer_id").select(
        "account_id", "customer_id", "account_type", "status", "balance"
    )


def deposits_by_account_status(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and balance per status as written."""
    return reports.deposits_by_account_status(silver(spark, folder, "accounts"))


def spend_by_segment_channel(spark: SparkSession, folder: str) -> DataFrame:
    """All-time posted debit spend and count per customer segment and channel."""
    return reports.spend_by_segment_channel(
        silver(spark, folder, "transactions"), silver(spark, folder, "accounts"), silver(spark, folder, "customers")
    )


# -- dashboard and glossary reports --------------------------------------------------------------

def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline tiles: customers, deposits, loan book of known customers, high-risk share."""
    return reports.kpi_summary(customer_360_view(spark, folder))


def monthly_spend_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Posted debit spend per month and channel."""
    return reports.monthly_spend_by_channel(daily_view(spark, folder))


def decline_rate_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and count-weighted decline rate per channel, highest first."""
    return reports.decline_rate_by_channel(daily_view(spark, folder))


def loan_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Loans, balance and mean borrower score per product and bucket, sorted."""
    return reports.loan_exposure(portfolio_view(spark, folder))


def risk_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and mean score per segment and risk tier, sorted."""
    return reports.risk_by_segment(customer_360_view(spark, folder))


def high_risk_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """The high-risk customers with the largest loan exposure."""
    return reports.high_risk_watchlist(customer_360_view(spark, folder), WATCHLIST_K)


def glossary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The glossary's named metrics in one row."""
    return reports.glossary_metrics(
        customer_360_view(spark, folder), portfolio_view(spark, folder), daily_view(spark, folder)
    )


def loan_book_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Loan book per product plus the all-products total."""
    return reports.loan_book_by_product(portfolio_view(spark, folder))


def high_risk_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """High-risk customers per segment."""
    return reports.high_risk_by_segment(customer_360_view(spark, folder))


def top_decline_channel(spark: SparkSession, folder: str) -> DataFrame:
    """The channel with the highest weighted decline rate in the report year."""
    return reports.top_decline_channel(daily_view(spark, folder), REPORT_YEAR)


def monthly_card_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Posted card debit spend per month of the report year."""
    return reports.monthly_channel_spend(daily_view(spark, folder), REPORT_YEAR, CARD_CHANNEL)


def top_delinquent_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The largest loan exposures among customers 90 or more days past due."""
    return reports.top_delinquent_customers(customer_360_view(spark, folder), DELINQUENT_DAYS, TOP_K_DELINQUENT)


def delinquent_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the share of the loan book 30 or more days past due."""
    return reports.delinquent_share(portfolio_view(spark, folder))


def deposits_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Deposits per segment, largest first."""
    return reports.deposits_by_segment(customer_360_view(spark, folder))


def severe_delinquency_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, loans and balance 90 or more days past due."""
    return reports.severe_delinquency_exposure(portfolio_view(spark, folder))


def monthly_decline_rate_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and weighted decline rate per month and channel."""
    return reports.monthly_decline_rate_by_channel(daily_view(spark, folder))


def risk_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, deposits and loan exposure per state and risk tier."""
    return reports.risk_by_state(customer_360_view(spark, folder))


def segment_loan_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, borrowers, loans and exposure per segment and risk tier."""
    return reports.segment_loan_exposure(customer_360_view(spark, folder))


# -- data quality ---------------------------------------------------------------------------

def dq_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Check: silver customers hold each customer id once."""
    return quality.dq_unique_customers(silver(spark, folder, "customers"))


def dq_unique_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Check: silver transactions hold each transaction id once."""
    return quality.dq_unique_transactions(silver(spark, folder, "transactions"))


def dq_orphan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Check: every silver account belongs to a known silver customer."""
    return quality.dq_orphan_accounts(silver(spark, folder, "accounts"), silver(spark, folder, "customers"))


def dq_negative_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Check: no silver transaction has a negative amount."""
    return quality.dq_negative_amounts(silver(spark, folder, "transactions"))


def dq_credit_score_range(spark: SparkSession, folder: str) -> DataFrame:
    """Check: silver credit scores lie between 300 and 850."""
    return quality.dq_credit_score_range(silver(spark, folder, "credit_bureau"))


def dq_customer_count_match(spark: SparkSession, folder: str) -> DataFrame:
    """Check: the customer view has as many rows as silver customers."""
    return quality.dq_customer_count_match(customer_360_view(spark, folder), silver(spark, folder, "customers"))


def quality_gate_report(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Run the batch with its quality gate and return the published report.

    A failed check stops a ``strict`` run, as started from the command line, once
    the report is published; otherwise the report is returned either way.
    """
    batch = Batch(spark, new_store(spark, "quality-gate"))
    feeds = landed_feeds(spark, folder)
    batch.bronze(feeds)
    batch.silver(feeds)
    batch.gold()
    try:
        return batch.quality_gate()
    except quality.QualityGateFailed as failed:
        if strict:
            raise
        return failed.report


# -- whole runs -----------------------------------------------------------------------------

def nightly_full_run(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Bronze, silver, gold and the gate over all deliveries; row count of every table written.

    A failed gate stops a ``strict`` run, as started from the command line, once
    the report is written; otherwise the table counts are returned either way.
    """
    batch = Batch(spark, new_store(spark, "nightly"))
    try:
        batch.run(landed_feeds(spark, folder))
    except quality.QualityGateFailed:
        if strict:
            raise
    return batch.table_counts()


def rerun_idempotence(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly batch twice on the same deliveries and store; row counts after each run."""
    store = new_store(spark, "rerun")
    counts = []
    for _ in range(2):
        batch = Batch(spark, store, reapply=True)
        try:
            batch.run(landed_feeds(spark, folder))
        except quality.QualityGateFailed:
            pass
        counts.append(batch.table_counts())
    first, second = counts
    return (
        first.withColumnRenamed("rows", "first_rows")
        .join(second.withColumnRenamed("rows", "second_rows"), ["layer", "table_name"], "full")
        .select("layer", "table_name", "first_rows", "second_rows")
    )


# -- profiles -------------------------------------------------------------------------------

def cast_failure_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and typed column, present values that failed to type."""
    return profiling.union_all([profiling.cast_failures(landed(spark, folder, s.name), s) for s in FILE_FEEDS])


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: exact repeats, rows without a key, distinct and conflicting keys."""
    return profiling.union_all([profiling.duplicate_keys(landed(spark, folder, s.name), s) for s in FILE_FEEDS])


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction delivery: rows, timed rows, rows later than the hour limit, worst lag."""
    return profiling.late_arrivals(landed(spark, folder, "transactions"), LATE_HOURS)


def approx_unique_transactions_check(spark: SparkSession, folder: str) -> DataFrame:
    """Exact bronze rows and a one-pass estimate of distinct transaction ids."""
    bronze = to_bronze(landed(spark, folder, "transactions"), TRANSACTIONS)
    return profiling.approx_distinct_ids(bronze, "txn_id", "approx_distinct_txn_ids")


# -- ordered and bounded incremental loads ---------------------------------------------------

def transactions_file_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Apply transaction deliveries in landing order with a durable log of applied deliveries."""
    store = new_store(spark, "file-replay")
    replay_deliveries(store, landed(spark, folder, "transactions"), TRANSACTIONS, REPLAY_STEP, _now())
    return store.read(SILVER, "transactions")


def watermark_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load transactions behind the stored high-water mark minus the look-back."""
    store = new_store(spark, "watermark")
    watermark_load(store, landed(spark, folder, "transactions"), TRANSACTIONS, WATERMARK_LOOKBACK, _now())
    return store.read(SILVER, "transactions")


# -- operations views --------------------------------------------------------------------------

def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed delivery: rows landed, valid, rejected and distinct valid keys."""
    parts = []
    for spec in FILE_FEEDS:
        cleaned = clean(to_bronze(landed(spark, folder, spec.name), spec), spec)
        ok = may_enter(spec)
        parts.append(reports.delivery_reconciliation(cleaned, ok, list(spec.primary_key), spec.name))
    return profiling.union_all(parts)


def valid_extracts(spark: SparkSession, folder: str, spec: SourceSpec) -> DataFrame:
    """One valid row per key and delivery of a full feed."""
    per_delivery = replace(spec, primary_key=(*spec.primary_key, INGEST_TS))
    return prepare(to_bronze(landed(spark, folder, spec.name), spec), per_delivery).valid


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Customers changing segment between consecutive customer extracts."""
    return reports.segment_migration(valid_extracts(spark, folder, CUSTOMERS))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer's profile and when it was valid."""
    profile = [c for c in CUSTOMERS.column_types if c != "customer_id"]
    return history.versions(valid_extracts(spark, folder, CUSTOMERS), "customer_id", profile)


def loan_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of loans moving between delinquency buckets from one loan extract to the next."""
    return history.loan_roll_rates(valid_extracts(spark, folder, LOANS), landed(spark, folder, "loans"))


def account_balance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's balance change between extracts against the transactions posted in between."""
    return history.balance_reconciliation(valid_extracts(spark, folder, ACCOUNTS), silver(spark, folder, "transactions"))


def unusual_spend_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Posted debits far above what the same account spent in the 90 days before."""
    return history.unusual_spend(silver(spark, folder, "transactions"))


def repair_rejected_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load transactions, then recover rejects whose amount or time was written in another format."""
    batch = Batch(spark, new_store(spark, "repair"), [TRANSACTIONS])
    feeds = landed_feeds(spark, folder, [TRANSACTIONS])
    batch.bronze(feeds)
    batch.silver(feeds)
    return repair_rejected(batch.store, TRANSACTIONS, _now())


def customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly batch, then erase every customer whom the newest extract no longer holds."""
    store = new_store(spark, "erasure")
    feeds = landed_feeds(spark, folder)
    try:
        Batch(spark, store).run(feeds)
    except quality.QualityGateFailed:
        pass  # the tables are complete; whether they pass doesn't matter here
    present = latest_delivery(feeds["customers"]).select("customer_id").distinct()
    return erase_customers(store, store.read(SILVER, "customers").join(present, "customer_id", "left_anti"))[0]


def withdraw_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load transactions, then take the week before the newest landing date out again; every transaction changed."""
    batch = Batch(spark, new_store(spark, "withdrawal"), [TRANSACTIONS])
    feeds = landed_feeds(spark, folder, [TRANSACTIONS])
    batch.bronze(feeds)
    batch.silver(feeds)
    bronze = batch.store.read(BRONZE, "transactions")
    last = bronze.agg(F.max(F.to_date(INGEST_TS))).scalar()
    week = F.to_date(INGEST_TS).between(F.date_sub(last, WITHDRAWN_DAYS), F.date_sub(last, 1))
    return withdraw(batch.store, TRANSACTIONS, bronze.where(week).select(SOURCE_FILE, INGEST_TS).distinct(), _now())


def shareable_copy(spark: SparkSession, folder: str, secret: str = EXAMPLE_SECRET) -> DataFrame:
    """Write the silver tables without names, emails and original ids; returns the copy of transactions."""
    store = new_store(spark, "shareable")
    share(store, {s.name: silver(spark, folder, s.name) for s in FILE_FEEDS}, secret)
    return store.read(SHARED, "transactions")


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the marts, then refresh the six dashboard tiles from them; size and total of each tile."""
    batch = _gold_job(spark, folder, "dashboard", FILE_FEEDS, MARTS)
    return refresh_dashboard(batch.store)


# -- synthetic data ---------------------------------------------------------------------------

def synthetic_feeds(
    spark: SparkSession, folder: str, scale: float = SYNTH_SCALE, seed: int = SYNTH_SEED,
    defect_rate: float = SYNTH_DEFECT_RATE,
):
    """The five landed feeds generated at ``scale`` times the size of the given ones, shaped like them.

    Each feed also gets the defects silver must handle (messy duplicates,
    rows missing a required value, exact repeats) on ``defect_rate`` of its
    rows per kind.
    """
    silver_feeds = {s.name: silver(spark, folder, s.name) for s in FILE_FEEDS}
    profile = profile_feeds(silver_feeds, landed(spark, folder, "customers"))
    feeds = generate_feeds(spark, profile, scale, seed)
    return {
        name: plant_defects(df, BY_NAME[name], seed, defect_rate).drop("_defect")
        for name, df in feeds.items()
    }


def synthetic_feeds_at_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five generated feeds as landed tables at the given feeds' size; name, folder and rows of each."""
    root = new_store(spark, "synthetic").root
    written = []
    for name, feed in synthetic_feeds(spark, folder).items():
        path = f"{root}/{LANDED_TABLES[name]}.parquet"
        feed.write.parquet(path)
        rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
        written.append(rows.select(F.lit(name).alias("feed"), F.lit(path).alias("folder"), "rows"))
    return profiling.union_all(written)


def dirty_landing_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Clean silver customers and transactions written back as landing CSV with planted defects.

    Returns the customer files as read back from the landing folder.
    """
    store = new_store(spark, "dirty-landing")
    for spec in (CUSTOMERS, TRANSACTIONS):
        dirty = plant_defects(as_landed_text(silver(spark, folder, spec.name), spec), spec, SYNTH_SEED)
        write_landing_csv(dirty, f"{store.root}/landing/{spec.name}")
    return read_csv_landing(spark, f"{store.root}/landing/customers")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


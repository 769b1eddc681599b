"""Synthetic landing feeds at any size, shaped after real ones.

``profile_feeds`` measures landed feeds in Spark: how often each category
occurs, how principals are spread per product, and a few sizes (accounts per
customer, transactions per account, the busiest account's share, loan and
bureau coverage, the delivery calendar). Categories and spreads stay small
tables, which generated rows join, so none is too rare to occur.
``generate_feeds`` then builds the five landed feeds at ``scale`` times the
profiled size entirely in Spark: ids are derived from a parent id and a
position, every value is a hash-seeded draw (see ``draws``), and the busiest
account's rows are generated in bounded chunks spread over tasks, so no task
holds a hot account alone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.synth.draws import integer_between, normal, uniform

CHUNK_ROWS = 20_000
#: Slots that the range from 0 to 1 is cut into, to join draws with shares by an equal slot.
SLOTS = 1024

# Syllables that names are built from: every consonant followed by every vowel.
_CONSONANTS = "bdfghklmnprstvxz"
_VOWELS = "aeiou"
SYLLABLES = [c + v for c in _CONSONANTS for v in _VOWELS]


@dataclass
class FeedProfile:
    customers: int
    accounts_per_customer: float
    txns_per_account: float
    busiest_account_share: float
    borrower_share: float
    most_loans: int
    reported_share: float
    shares: DataFrame  # per category of a column: the part of 0 to 1 that stands for it, and the slots it touches
    principals: DataFrame  # per product: the thousandths of its principals, from a quantile sketch
    extracts: list[tuple[str, dt.datetime]]
    start: dt.date
    end: dt.date


def category_counts(df: DataFrame, **columns: Column) -> DataFrame:
    """How often each non-null value of the named columns occurs, in one pass over ``df``."""
    pairs = F.array(*[F.struct(F.lit(name).alias("column"), c.cast("string").alias("value")) for name, c in columns.items()])
    return df.select(F.explode(pairs).alias("p")).where("p.value IS NOT NULL").groupBy("p.column", "p.value").count()


def shares_of(counts: DataFrame) -> DataFrame:
    """Each column's categories side by side from 0 to 1, as wide as they are frequent, once per slot they touch."""
    column = Window.partitionBy("column")
    so_far = F.sum("count").over(column.orderBy(F.desc("count"), "value").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("count").over(column)
    placed = counts.select("column", "value", ((so_far - F.col("count")) / total).alias("low"), (so_far / total).alias("high"))
    last = F.least(F.ceil(F.col("high") * SLOTS) - 1, F.lit(SLOTS - 1))
    return placed.withColumn("slot", F.explode(F.sequence(F.floor(F.col("low") * SLOTS), F.greatest(last, F.floor(F.col("low") * SLOTS)))))


def profile_feeds(silver: dict[str, DataFrame], landed_customers: DataFrame) -> FeedProfile:
    """Measure silver feeds; the customers' deliveries give the extract calendar.

    Small results are checkpointed, so that generating rows doesn't read the feeds again.
    """
    cust, acct, txn = silver["customers"], silver["accounts"], silver["transactions"]
    loans, credit = silver["loans"], silver["credit_bureau"]
    debit = F.col("txn_type") == "debit"
    per_borrower = loans.groupBy("customer_id").count()
    counts = (
        category_counts(cust, segment=F.col("segment"), state=F.col("state"))
        .union(category_counts(acct, account_status=F.col("status")))
        .union(category_counts(
            txn, txn_type=F.col("txn_type"), debit_channel=F.when(debit, F.col("channel")),
            merchant_category=F.col("merchant_category"), txn_status=F.col("status"),
        ))
        .union(category_counts(loans, product=F.col("product")))
        .union(category_counts(per_borrower, loans_per_borrower=F.col("count")))
    )
    per_account = txn.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"), F.min("txn_ts").alias("first"), F.max("txn_ts").alias("last"))
    activity = per_account.agg(F.sum("n").alias("n"), F.max("n").alias("busiest"), F.min("first").alias("first"), F.max("last").alias("last")).first()
    borrowers = per_borrower.agg(F.count(F.lit(1)).alias("n"), F.max("count").alias("most")).first()
    extracts = landed_customers.select("file_name", "landed_at").distinct().orderBy("landed_at").collect()
    n_cust, n_acct, n_txn, busiest = cust.count(), acct.count(), activity["n"] or 0, activity["busiest"] or 0
    sketch, ranks = F.kll_sketch_agg_double(F.col("principal").cast("double")), [i / 1000 for i in range(1001)]
    priced = loans.where("product IS NOT NULL AND principal IS NOT NULL").groupBy("product")
    return FeedProfile(
        customers=n_cust,
        accounts_per_customer=n_acct / max(n_cust, 1),
        txns_per_account=(n_txn - busiest) / max(n_acct - 1, 1),
        busiest_account_share=busiest / max(n_txn, 1),
        borrower_share=borrowers["n"] / max(n_cust, 1),
        most_loans=borrowers["most"] or 1,
        reported_share=credit.select("customer_id").distinct().count() / max(n_cust, 1),
        shares=shares_of(counts).checkpoint(),
        principals=priced.agg(F.kll_sketch_get_quantile_double(sketch, F.lit(ranks)).alias("spread")).checkpoint(),
        extracts=[(r["file_name"], r["landed_at"]) for r in extracts],
        start=activity["first"].date() if activity["first"] else dt.date(2024, 1, 1),
        end=activity["last"].date() if activity["last"] else dt.date(2025, 12, 31),
    )


def _with_category(df: DataFrame, profile: FeedProfile, column: str, name: str, u: Column, default: str) -> DataFrame:
    """``df`` with ``name``: the category of ``column`` whose part of 0 to 1 holds the draw ``u``."""
    mine = profile.shares.where(F.col("column") == column).select(
        F.col("slot").alias("_slot"), F.col("low").alias("_low"), F.col("high").alias("_high"), F.col("value").alias("_value")
    )
    drawn = df.withColumn("_u", u).withColumn("_at", F.floor(F.col("_u") * SLOTS))
    fits = (F.col("_at") == F.col("_slot")) & (F.col("_u") >= F.col("_low")) & (F.col("_u") < F.col("_high"))
    found = drawn.join(mine, fits, "left").withColumn(name, F.coalesce("_value", F.lit(default)))
    return found.drop("_u", "_at", "_slot", "_low", "_high", "_value")


def _name(seed: int, stream: str, key: Column) -> Column:
    syl = F.array(*[F.lit(s) for s in SYLLABLES])
    n = len(SYLLABLES)
    parts = [
        F.element_at(syl, integer_between(uniform(seed, f"{stream}{i}", key), 1, n)) for i in range(3)
    ]
    three = uniform(seed, f"{stream}.len", key) < F.lit(0.5)
    word = F.when(three, F.concat(*parts)).otherwise(F.concat(*parts[:2]))
    return F.initcap(word)


def _extract_rows(df: DataFrame, profile: FeedProfile, since: str) -> DataFrame:
    """One row per extract dated on or after ``since``: each full extract holds everything existing by then."""
    ex = F.explode(
        F.array(
            *[
                F.struct(F.lit(fn).alias("file_name"), F.lit(ts).cast("timestamp_ntz").alias("landed_at"), F.lit(i).alias("extract"))
                for i, (fn, ts) in enumerate(profile.extracts)
            ]
        )
    )
    return df.withColumn("_x", ex).select("*", "_x.*").drop("_x").where(
        F.col(since) <= F.to_date(F.col("landed_at"))
    )


def _money(c: Column) -> Column:
    """Money as plain decimal text with two places."""
    return F.regexp_replace(F.format_number(c, 2), ",", "")


def generate_feeds(spark: SparkSession, profile: FeedProfile, scale: float = 1.0, seed: int = 42) -> dict[str, DataFrame]:
    """The five landed feeds (text columns plus file_name, landed_at) at ``scale`` times the profile."""
    n_cust = max(1, int(round(profile.customers * scale)))
    span_days = max((profile.end - profile.start).days, 1)
    start = F.lit(profile.start)
    end = F.lit(profile.end)
    cid = F.col("id")

    customers = spark.range(n_cust).select(
        cid,
        F.format_string("C%09d", cid + 1).alias("customer_id"),
        _name(seed, "first", cid).alias("first_name"),
        _name(seed, "last", cid).alias("last_name"),
        F.date_add(start, integer_between(uniform(seed, "signup", cid), 0, span_days)).alias("signup"),
    )
    customers = _with_category(customers, profile, "state", "state", uniform(seed, "state", cid), "CA")
    customers = _with_category(customers, profile, "segment", "segment", uniform(seed, "segment", cid), "Retail")
    customers = customers.withColumn(
        "email",
        F.lower(F.concat_ws("", "first_name", F.lit("."), "last_name", (cid + 1).cast("string"), F.lit("@example.com"))),
    )
    cust_rows = _extract_rows(customers, profile, "signup").select(
        "customer_id", "first_name", "last_name", "email", "state",
        F.date_format("signup", "yyyy-MM-dd").alias("signup_date"), "segment", "file_name", "landed_at",
    )

    second = uniform(seed, "acct.n", cid) < F.lit(max(0.0, min(1.0, profile.accounts_per_customer - 1.0)))
    accounts = customers.select(
        cid.alias("cust_idx"), "customer_id", "signup",
        F.explode(F.when(second, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("slot"),
    )
    aid = F.col("cust_idx") * 2 + F.col("slot")
    first_type = F.when(uniform(seed, "acct.type", F.col("cust_idx")) < 0.55, "Checking").otherwise("Savings")
    accounts = accounts.select(
        aid.alias("acct_idx"),
        F.format_string("A%010d", aid + 1).alias("account_id"),
        "customer_id",
        F.when(F.col("slot") == 0, first_type)
        .otherwise(F.when(first_type == "Checking", "Savings").otherwise("Checking"))
        .alias("account_type"),
        F.date_add("signup", integer_between(uniform(seed, "acct.open", aid), 0, 60)).alias("opened"),
        F.round(F.exp(F.lit(7.5) + F.lit(1.2) * normal(seed, "acct.bal", aid)), 2).alias("bal"),
    ).where(F.col("opened") <= end)
    status = uniform(seed, "acct.status", F.col("acct_idx"))
    accounts = _with_category(accounts, profile, "account_status", "status", status, "Active")
    acct_rows = _extract_rows(accounts, profile, "opened").select(
        "account_id", "customer_id", "account_type", F.date_format("opened", "yyyy-MM-dd").alias("open_date"),
        "status", _money(F.col("bal")).alias("balance"), "file_name", "landed_at",
    )

    mean = max(profile.txns_per_account, 1.0)
    # Closed accounts get no transactions; the busiest account is always open.
    open_accts = accounts.where((F.col("status") != "Closed") | (F.col("acct_idx") == 0))
    busiest_extra = profile.busiest_account_share / max(1e-9, 1.0 - profile.busiest_account_share)
    total_normal = open_accts.count() * mean
    n_rows = F.when(
        F.col("acct_idx") == 0, F.lit(int(round(busiest_extra * total_normal))) + F.lit(int(mean))
    ).otherwise(integer_between(uniform(seed, "txn.n", F.col("acct_idx")), 1, max(1, int(2 * mean) - 1)))
    plan = open_accts.select("acct_idx", "account_id", "opened", n_rows.alias("n"))
    chunks = plan.select(
        "acct_idx", "account_id", "opened", "n",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / CHUNK_ROWS).cast("int"))).alias("chunk"),
    )
    # Spread chunks over tasks before expanding them, so the busiest account is generated in parallel.
    chunks = chunks.repartition("acct_idx", "chunk")
    rows = chunks.select(
        "*",
        F.explode(
            F.sequence(
                F.col("chunk") * CHUNK_ROWS,
                F.least(F.col("n"), (F.col("chunk") + 1) * CHUNK_ROWS) - 1,
            )
        ).alias("pos"),
    )
    most_rows = int(round(busiest_extra * total_normal)) + 2 * int(mean) + 1
    tid = F.col("acct_idx") * F.lit(max(1_000_000, most_rows)) + F.col("pos")  # no two accounts share ids
    days_open = F.greatest(F.datediff(end, F.col("opened")), F.lit(0))
    ts = F.timestamp_seconds(
        F.unix_seconds(F.to_timestamp(F.col("opened")))
        + F.floor(uniform(seed, "txn.ts", tid) * (days_open + 1) * F.lit(86400) / F.lit(60)) * F.lit(60)
    )
    rows = rows.withColumn("tid", tid)
    for column, name, default in (
        ("txn_type", "txn_type", "debit"), ("debit_channel", "debit_channel", "card"),
        ("merchant_category", "category", "grocery"), ("txn_status", "status", "posted"),
    ):
        rows = _with_category(rows, profile, column, name, uniform(seed, f"txn.{column}", tid), default)
    debit = F.col("txn_type") == "debit"
    late = uniform(seed, "txn.late", tid)
    lag_days = F.when(late < 0.002, integer_between(uniform(seed, "txn.lag2", tid), 60, 200)).when(
        late < 0.022, integer_between(uniform(seed, "txn.lag", tid), 2, 30)
    ).otherwise(F.lit(0))
    file_day = F.date_add(F.to_date(ts), lag_days)
    txns = rows.select(
        F.format_string("T%012d", tid).alias("txn_id"),
        "account_id",
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("txn_ts"),
        _money(F.round(F.exp(F.lit(3.6) + F.lit(1.1) * normal(seed, "txn.amt", tid)), 2)).alias("amount"),
        "txn_type",
        F.when(debit, F.col("debit_channel")).otherwise("ach").alias("channel"),
        F.when(debit, F.col("category")).alias("merchant_category"),
        "status",
        F.when(F.to_date(ts) >= F.lit(dt.date(2025, 7, 1)), F.lit("USD")).alias("currency"),
        F.concat(F.lit("transactions_"), F.date_format(file_day, "yyyyMMdd"), F.lit(".csv")).alias("file_name"),
        (
            F.to_timestamp(F.date_add(file_day, 1)).cast("timestamp_ntz")
            + F.make_dt_interval(mins=integer_between(uniform(seed, "txn.land", file_day.cast("string")), 60, 480))
        ).alias("landed_at"),
    )

    lid_base = F.col("id")
    borrower = uniform(seed, "loan.has", lid_base) < F.lit(profile.borrower_share)
    borrowers = _with_category(customers.where(borrower), profile, "loans_per_borrower", "n", uniform(seed, "loan.n", lid_base), "1")
    loans = borrowers.select(
        F.col("id").alias("cust_idx"), "customer_id", "signup",
        F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("k"),
    )
    lid = F.col("cust_idx") * profile.most_loans + F.col("k")
    loans = _with_category(loans, profile, "product", "product", uniform(seed, "loan.product", lid), "Personal")
    loans = loans.join(profile.principals, "product", "left")
    drawn = F.element_at("spread", integer_between(uniform(seed, "loan.principal", lid), 1, 1001))
    principal = F.round(F.coalesce(drawn, F.lit(10_000.0))).cast("long")
    dpd_u = uniform(seed, "loan.dpd", lid)
    loans = loans.select(
        F.format_string("L%09d", lid).alias("loan_id"),
        "customer_id",
        "product",
        principal.cast("string").alias("principal"),
        F.format_number(F.lit(5.5) + uniform(seed, "loan.rate", lid) * F.lit(19.4), 2).alias("interest_rate"),
        F.date_add("signup", integer_between(uniform(seed, "loan.orig", lid), 0, 90)).alias("orig"),
        (integer_between(uniform(seed, "loan.term", lid), 1, 5) * 12).cast("string").alias("term_months"),
        _money(principal * (F.lit(0.2) + F.lit(0.8) * uniform(seed, "loan.out", lid))).alias("outstanding_balance"),
        F.when(dpd_u < 0.8, F.lit(0)).otherwise(integer_between(uniform(seed, "loan.dpdv", lid), 1, 180))
        .cast("string")
        .alias("days_past_due"),
    ).where(F.col("orig") <= end)
    loan_rows = _extract_rows(loans, profile, "orig").select(
        "loan_id", "customer_id", "product", "principal", "interest_rate",
        F.date_format("orig", "yyyy-MM-dd").alias("origination_date"), "term_months", "outstanding_balance",
        "days_past_due", "file_name", "landed_at",
    )

    quarter_ends = [
        dt.date(y, m, d) for y in range(profile.start.year, profile.end.year + 1)
        for m, d in ((3, 31), (6, 30), (9, 30), (12, 31))
        if profile.start <= dt.date(y, m, d) <= profile.end + dt.timedelta(days=1)
    ]
    reported = uniform(seed, "bureau.has", F.col("id")) < F.lit(profile.reported_share)
    reports = customers.where(reported).select(
        "id", "customer_id", "signup", F.explode(F.array(*[F.lit(q) for q in quarter_ends])).alias("report")
    ).where(F.col("report") >= F.col("signup"))
    rkey = F.concat_ws("/", F.col("customer_id"), F.col("report").cast("string"))
    score = F.least(F.greatest(F.round(F.lit(690.0) + F.lit(60.0) * normal(seed, "bureau.score", rkey)), F.lit(300)), F.lit(850))
    credit_rows = reports.select(
        "customer_id",
        F.date_format("report", "yyyy-MM-dd").alias("report_date"),
        score.cast("int").cast("string").alias("credit_score"),
        _money(F.exp(F.lit(9.5) + F.lit(0.9) * normal(seed, "bureau.debt", rkey))).alias("total_debt"),
        F.floor(F.lit(4) * F.pow(uniform(seed, "bureau.del", rkey), F.lit(6))).cast("string").alias("delinquencies_24m"),
        F.concat(
            F.lit("bureau_"), F.year("report").cast("string"), F.lit("Q"), F.quarter("report").cast("string"), F.lit(".csv")
        ).alias("file_name"),
        F.to_timestamp(F.date_add("report", 5)).cast("timestamp_ntz").alias("landed_at"),
    )
    return {
        "customers": cust_rows,
        "accounts": acct_rows,
        "transactions": txns,
        "loans": loan_rows,
        "credit_bureau": credit_rows,
    }

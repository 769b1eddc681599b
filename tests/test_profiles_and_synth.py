"""Profiles against brute force, the distinct-id estimate, and synthetic feeds."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F

from vaultline import jobs
from vaultline.plans.silver import prepare
from vaultline.sources.landing import read_csv_landing, to_bronze
from vaultline.spec import CUSTOMERS, FILE_FEEDS, TRANSACTIONS
from vaultline.synth.defects import as_landed_text, plant_defects, write_landing_csv
from vaultline.synth.draws import uniform
from vaultline.synth.feeds import _with_category, generate_feeds, profile_feeds, shares_of

T = dt.datetime(2025, 1, 1)


def test_generated_feeds_do_not_depend_on_partitioning(spark, tiny):
    silver = {s: jobs.silver(spark, tiny, s) for s in ("customers", "accounts", "transactions", "loans", "credit_bureau")}
    profile = profile_feeds(silver, jobs.landed(spark, tiny, "customers"))
    a = generate_feeds(spark, profile, scale=0.5, seed=7)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate_feeds(spark, profile, scale=0.5, seed=7)
        for name in a:
            assert a[name].exceptAll(b[name]).count() == 0, name
            assert a[name].columns == jobs.landed(spark, tiny, name).columns
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    tx = a["transactions"]
    busiest = tx.groupBy("account_id").count().agg(F.max("count")).first()[0]
    assert busiest / tx.count() > 0.5 * profile.busiest_account_share
    assert tx.select("txn_id").distinct().count() == tx.count()


def test_planted_defects_round_trip_through_csv(spark, tiny, scratch):
    clean = as_landed_text(jobs.silver(spark, tiny, "customers"), CUSTOMERS)
    dirty = plant_defects(clean, CUSTOMERS, seed=1, rate=0.05)
    kinds = {r["_defect"]: r["count"] for r in dirty.groupBy("_defect").count().collect()}
    assert kinds[None] == clean.count() and all(kinds.get(k, 0) > 0 for k in
                                                 ("messy_duplicate", "missing_required", "exact_repeat"))
    folder = f"{scratch}/landing"
    write_landing_csv(dirty, folder)
    back = read_csv_landing(spark, folder)
    assert back.count() == dirty.count()
    cols = [c for c, _ in CUSTOMERS.columns] + ["file_name"]
    assert back.select(*cols).exceptAll(dirty.select(*cols)).count() == 0


def test_generated_feeds_run_through_silver(spark, tiny):
    feeds = jobs.synthetic_feeds(spark, tiny, scale=0.3, seed=3, defect_rate=0.02)
    batch = prepare(to_bronze(feeds["transactions"], TRANSACTIONS), TRANSACTIONS)
    valid = batch.valid
    assert valid.count() == valid.select("txn_id").distinct().count() > 0
    assert batch.rejected.count() > 0
    reasons = {r[0] for r in batch.rejected.select("_reject_reason").distinct().collect()}
    assert reasons == {"missing: amount"}  # messy duplicates type as well as the rows they repeat


def test_messy_duplicates_collapse_in_silver(spark, tiny):
    for spec in (CUSTOMERS, TRANSACTIONS):
        clean = as_landed_text(jobs.silver(spark, tiny, spec.name), spec)
        dirty = plant_defects(clean, spec, seed=2, rate=0.1)
        messy = dirty.where("_defect = 'messy_duplicate'").drop("_defect")
        assert messy.exceptAll(clean).count() > 0
        batch = prepare(to_bronze(clean.unionByName(messy), spec), spec)
        assert batch.rejected.count() == 0 and batch.valid.count() == clean.count()


def test_rare_categories_are_drawn_as_often_as_they_occur(spark, tiny):
    counts = spark.createDataFrame([("state", "rare", 1), ("state", "often", 9_999), ("segment", "only", 5)], "column string, value string, count long")
    profile = SimpleNamespace(shares=shares_of(counts))
    drawn = _with_category(spark.range(100_000), profile, "state", "state", uniform(1, "x", F.col("id")), "none")
    found = {r["state"]: r["count"] for r in drawn.groupBy("state").count().collect()}
    assert found.keys() == {"rare", "often"} and found["rare"] < 50 and sum(found.values()) == 100_000


def test_principals_follow_their_product(spark, small):
    silver = {s.name: jobs.silver(spark, small, s.name) for s in FILE_FEEDS}
    profile = profile_feeds(silver, jobs.landed(spark, small, "customers"))
    loans = generate_feeds(spark, profile, scale=3, seed=5)["loans"].dropDuplicates(["loan_id"])
    median = lambda df: {r[0]: r[1] for r in df.groupBy("product").agg(F.median(F.col("principal").cast("double"))).collect()}
    spread = {r[0]: r[1] for r in silver["loans"].groupBy("product").agg(F.stddev(F.col("principal").cast("double"))).collect()}
    theirs = median(silver["loans"].where("product IS NOT NULL"))
    ours = median(loans)
    assert {p for p, m in theirs.items() if spread[p]} <= ours.keys()
    assert all(abs(ours[p] - theirs[p]) < 0.35 * spread[p] for p in ("Personal", "Auto", "Credit Card"))
    assert loans.groupBy("customer_id").count().agg(F.max("count")).first()[0] == profile.most_loans

"""Risk tier, delinquency buckets and rate rounding at their edges."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from vaultline.functions.business import delinquency_bucket, risk_tier, share_pct, weighted_rate


def test_risk_tier_edges(spark):
    rows = [(0, 579), (0, 580), (0, 669), (0, 670), (0, None), (29, 700), (30, 700), (89, 700), (90, 700)]
    df = spark.createDataFrame(rows, "dpd int, score int")
    got = [r[0] for r in df.select(risk_tier("dpd", "score")).collect()]
    assert got == ["High", "Medium", "Medium", "Low", "Low", "Low", "Medium", "Medium", "High"]


def test_delinquency_buckets(spark):
    df = spark.createDataFrame([(-1,), (0,), (29,), (30,), (60,), (90,), (None,)], "d int")
    got = [r[0] for r in df.select(delinquency_bucket("d")).collect()]
    assert got == ["2. 1-29 DPD", "1. Current", "2. 1-29 DPD", "3. 30-59 DPD", "4. 60-89 DPD",
                   "5. 90+ DPD", "5. 90+ DPD"]


def test_share_rounds_mean_to_five_places_first(spark):
    df = spark.createDataFrame([("declined",)] * 5 + [("posted",)] * 6, "status string")
    r = df.agg(share_pct(F.col("status") == "declined", 2).alias("p")).first()
    assert r["p"] == Decimal("45.46")
    assert df.agg(share_pct(F.col("status") == "declined", 2)).schema.fields[0].dataType.simpleString() == "decimal(17,2)"


def test_weighted_rate(spark):
    df = spark.createDataFrame([(Decimal("10.00"), 3), (Decimal("0.00"), 1)], "r decimal(17,2), n bigint")
    assert df.agg(weighted_rate("r", "n")).first()[0] == Decimal("7.50")

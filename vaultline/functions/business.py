"""Business rules as column expressions: risk tier, delinquency bucket, rates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultline.functions.cleaning import col_of

# Risk-tier thresholds: worst days past due and credit score.
HIGH_DPD = 90
HIGH_SCORE = 580
MEDIUM_DPD = 30
MEDIUM_SCORE = 670

# Delinquency buckets by days past due: (upper bound exclusive, label); the
# first label is for exactly 0 days, the last for everything else.
CURRENT_BUCKET = "1. Current"
BUCKETS = ((30, "2. 1-29 DPD"), (60, "3. 30-59 DPD"), (90, "4. 60-89 DPD"))
SEVERE_BUCKET = "5. 90+ DPD"
DELINQUENT_BUCKETS = ("3. 30-59 DPD", "4. 60-89 DPD", "5. 90+ DPD")


def risk_tier(
    worst_dpd: str | Column,
    score: str | Column,
    high_dpd: int = HIGH_DPD,
    high_score: int = HIGH_SCORE,
    medium_dpd: int = MEDIUM_DPD,
    medium_score: int = MEDIUM_SCORE,
) -> Column:
    """'High', 'Medium' or 'Low'. A NULL score never raises the tier."""
    dpd, sc = col_of(worst_dpd), col_of(score)
    high = (dpd >= high_dpd) | F.coalesce(sc < high_score, F.lit(False))
    medium = (dpd >= medium_dpd) | F.coalesce(sc < medium_score, F.lit(False))
    return F.when(high, "High").when(medium, "Medium").otherwise("Low")


def delinquency_bucket(dpd: str | Column) -> Column:
    """Bucket label for days past due; negatives fall in the 1-29 bucket, NULL in 90+."""
    d = col_of(dpd)
    expr = F.when(d == 0, CURRENT_BUCKET)
    for upper, label in BUCKETS:
        expr = expr.when(d < upper, label)
    return expr.otherwise(SEVERE_BUCKET)


def indicator(cond: Column) -> Column:
    """1.0 where ``cond`` holds, else 0, as an exact decimal so averages stay exact."""
    return F.when(cond, F.lit(Decimal("1.0"))).otherwise(F.lit(0))


def share_pct(cond: Column, digits: int) -> Column:
    """Aggregate: percentage of rows where ``cond`` holds.

    The mean of the decimal indicator is kept to 5 places before it is scaled
    and rounded half up to ``digits``, so 5 of 11 gives 45.46.
    """
    return F.round(F.avg(indicator(cond)) * F.lit(100), digits)


def weighted_rate(rate: str | Column, weight: str | Column, digits: int = 2) -> Column:
    """Aggregate: mean of stored rates weighted by their row counts, rounded half up."""
    r, w = col_of(rate), col_of(weight)
    return F.round(F.try_divide(F.sum(r * w), F.sum(w)), digits)

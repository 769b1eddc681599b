"""Cleaning, typing and validation rules on small hand-made rows, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vaultline.functions.cleaning import blank_to_null, strict_cast
from vaultline.spec import  SourceSpec, SpecError

import pytest


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_blank_to_null_only_spaces(spark):
    df = _one_col(spark, ["", "  ", "\t", " x ", None])
    got = [r[0] for r in df.select(blank_to_null("v")).collect()]
    assert got == [None, None, "\t", " x ", None]


@pytest.mark.parametrize(
    "type_name, raw, expected",
    [
        ("date", "2024-02-29", dt.date(2024, 2, 29)),
        ("date", "2024-02-30", None),
        ("date", "0000-00-00", None),
        ("date", "03/04/2025", None),
        ("date", "2025", None),
        ("date", "unknown", None),
        ("decimal(18,2)", "12.5", Decimal("12.50")),
        ("decimal(18,2)", "-0.005", Decimal("-0.01")),
        ("decimal(18,2)", "1.005", Decimal("1.01")),
        ("decimal(18,2)", "12,50", None),
        ("decimal(18,2)", "$8.00", None),
        ("decimal(18,2)", "n/a", None),
        ("decimal(18,2)", " 12", None),
        ("decimal(18,2)", "99999999999999999999", None),
        ("decimal(5,2)", "12.5%", None),
        ("int", "36", 36),
        ("int", "36.0", None),
        ("int", "-1", -1),
        ("int", "712.0", None),
        ("int", "99999999999", None),
        ("timestamp_ntz", "2025-03-04 12:34:00", dt.datetime(2025, 3, 4, 12, 34)),
        ("timestamp_ntz", "2025-03-04", dt.datetime(2025, 3, 4)),
        ("timestamp_ntz", "04/03/2025 12:34", None),
        ("timestamp_ntz", "2025-02-30 12:00:00", None),
    ],
)
def test_strict_cast(spark, type_name, raw, expected):
    got = _one_col(spark, [raw]).select(strict_cast(F.col("v"), type_name)).first()[0]
    assert got == expected


def test_unknown_load_type_or_format_rejected():
    with pytest.raises(SpecError):
        SourceSpec(name="x", source_system="s", format="csv", load_type="ful", primary_key=("k",))
    with pytest.raises(SpecError):
        SourceSpec(name="x", source_system="s", format="xml", load_type="full", primary_key=("k",))


def test_a_trailing_newline_is_not_part_of_a_value(spark):
    row = spark.createDataFrame([("12\n", "2025-01-02\n")], "a string, d string")
    assert row.select(strict_cast("a", "decimal(9,2)"), strict_cast("a", "int"), strict_cast("d", "date")).first() == (None, None, None)

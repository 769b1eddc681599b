"""Plant the defects that silver must handle into a clean feed, and write it out as landing CSV.

Three defects, each on a hash-chosen share of rows so the count grows with
the feed: a *messy duplicate* (padded where the feed's rules trim, in the other
case where they set one, spaces instead of nothing, so that cleaning makes it
match again), a *row missing a required
value*, and an *exact repeat*. Rows are chosen by a draw on their key, so
the same seed picks the same rows however the feed is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.sources.landing import DELIVERY, FILE_NAME, LANDED_AT
from vaultline.spec import SourceSpec
from vaultline.synth.draws import uniform

DEFECT = "_defect"


def as_landed_text(silver: DataFrame, spec: SourceSpec) -> DataFrame:
    """A silver table back as landed text: declared columns as strings plus its delivery columns."""
    cols = []
    for c, t in spec.columns:
        col = F.col(c)
        if t.strip().lower() == "timestamp":
            col = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
        cols.append(col.cast("string").alias(c))
    return silver.select(*cols, F.col("_source_file").alias(FILE_NAME), F.col("_ingest_ts").alias(LANDED_AT))


def _messy(c: str, spec: SourceSpec) -> Column:
    v = F.col(c)
    if c in spec.lowercase:
        v = F.upper(v)
    elif c in spec.uppercase:
        v = F.lower(v)
    if c in spec.trim:
        v = F.concat(F.lit("  "), v, F.lit(" "))
    return F.coalesce(v, F.lit("  "))


def plant_defects(clean: DataFrame, spec: SourceSpec, seed: int = 42, rate: float = 0.002) -> DataFrame:
    """The clean rows plus messy duplicates, rows missing a required value and exact repeats.

    Each planted row carries ``_defect`` ('messy_duplicate', 'missing_required'
    or 'exact_repeat'); original rows carry NULL.
    """
    key = [F.col(k).cast("string") for k in spec.primary_key]
    u = uniform(seed, f"defect.{spec.name}", *key, F.col(LANDED_AT).cast("string"))
    keys = set(spec.primary_key)
    text = [f.name for f in clean.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in keys
            and f.name not in DELIVERY]
    target = next((c for c in reversed(spec.required) if c not in keys), spec.required[-1] if spec.required else None)
    nothing = {} if target is None else {target: F.lit(None).cast(clean.schema[target].dataType)}

    def row(defect: str | None, changed: dict[str, Column]) -> Column:
        return F.struct(*[changed.get(c, F.col(c)).alias(c) for c in clean.columns], F.lit(defect).cast("string").alias(DEFECT))

    rows = F.array(
        row(None, {}),
        F.when(F.col("_u") < rate, row("messy_duplicate", {c: _messy(c, spec) for c in text})),
        F.when((F.col("_u") >= rate) & (F.col("_u") < 2 * rate), row("missing_required", nothing)),
        F.when((F.col("_u") >= 2 * rate) & (F.col("_u") < 3 * rate), row("exact_repeat", {})),
    )
    return clean.withColumn("_u", u).select(F.inline(F.array_compact(rows)))


def write_landing_csv(rows: DataFrame, folder: str) -> None:
    """Write headered CSV, one folder per landing file name (``file_name=<name>/``); a large one holds several files.

    Padding is written as is: the defects include padded text that cleaning must strip.
    """
    body = rows.drop(LANDED_AT, DEFECT)
    (
        body.hint("rebalance", FILE_NAME)
        .write.partitionBy(FILE_NAME)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )

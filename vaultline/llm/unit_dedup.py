"""Substring dedup by line: the earliest occurrence of every normalised line stays, later ones are removed.

Lines meet by digest only. What returns to the documents is the list of lines
that stay, keyed by document, so a line that a third of all documents share is
combined before it moves and never gathers in one task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.lines import digest, normal, without_lines
from vaultline.llm.rows import ROW, numbered, stored, table

#: Shorter lines, such as headings and stock phrases, repeat in texts that share nothing else; 0 compares all.
LEAST_CHARS = 100
_UNIT = pa.list_(pa.struct([("line", pa.int32()), ("digest", pa.binary())]))


def units(text: str | None, least_chars: int) -> list[dict]:
    """Number and digest of each non-blank line with enough characters."""
    normals = enumerate(map(normal, (text or "").split("\n")))
    return [{"line": n, "digest": digest(line.encode())} for n, line in normals if line and len(line) >= least_chars]


def deduplicated(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS
) -> DataFrame:
    """Per row of ``docs``: id, ``text`` without repeated lines, ``n_units``, ``n_removed`` and ``removed`` spans.

    Lines count as equal in any case and spacing. Occurrences rank by id, then by
    place in the document, rows without an id last; repeated rows keep the first.
    Lines of fewer than ``least_chars`` characters, single spaces counted, always
    stay and are no units; blank ones never are. Spans are characters of the original text. A null text stays null; an
    empty table gives an empty result.
    """

    @F.arrow_udf("array<struct<line:int,digest:binary>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([units(t.as_py(), least_chars) for t in texts], _UNIT)

    rows = numbered(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")))
    lines = stored(rows.select(ROW, "id", found("text").alias("units")), "line-units")
    each = lines.select(ROW, "id", F.explode("units").alias("u")).select(ROW, "id", "u.line", "u.digest")
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", ROW, "line")
    firsts = each.groupBy("digest").agg(F.min(place).alias("first")).select("first.*")
    stay = firsts.groupBy(ROW).agg(F.collect_list("line").alias("stay"))
    gone = F.array_except(F.col("units.line"), F.coalesce("stay", F.array().cast("array<int>")))
    gone = lines.join(stay, ROW, "left").select(ROW, F.size("units").alias("n_units"), gone.alias("gone"))
    changed = stored(gone, "repeated-lines")
    out = rows.join(changed, ROW).withColumn("cut", without_lines(F.col("text"), F.col("gone")))
    return out.select(
        F.col("id").alias(id_col), F.col("cut.text").alias("text"), "n_units", F.size("gone").alias("n_removed"), "cut.removed"
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier place in the corpus already has."""
    return deduplicated(table(spark, folder, "documents"))

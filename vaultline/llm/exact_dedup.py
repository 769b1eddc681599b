"""Exact document dedup over recipes of content-defined chunks.

A text is cut where the sum of random values of its last bytes hits a chosen
residue, so equal texts are cut alike. Chunks with equal bytes get one
identifier: their 64-bit hash, with a number that tells apart different chunks
that happen to share a hash (each distinct chunk moves once to verify that).
Documents are then compared by their ordered identifier lists, a few bytes for
every two thousand of text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.llm.byte_blocks import BYTE_VALUES, blocks
from vaultline.llm.rows import ROW, as_bytes, numbered, stored, table, without_rows

WINDOW = 16
MEAN_BITS = 11
SHORTEST, LONGEST = 256, 1 << 16


def cut(data: np.ndarray, at: np.ndarray) -> list[list[int]]:
    """For each text of a block, the ends of its chunks; the last is its length."""
    total = np.cumsum(BYTE_VALUES[data] >> np.uint64(20))
    rolled = total[WINDOW:] - total[:-WINDOW]
    marks = np.flatnonzero((rolled * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - MEAN_BITS) == 0) + WINDOW + 1
    found = []
    for start, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        ends, last = [], 0
        inside = marks[np.searchsorted(marks, start + WINDOW, "right") : np.searchsorted(marks, end)]
        for mark in [*(inside - start).tolist(), end - start]:
            while mark - last > LONGEST:
                last += LONGEST
                ends.append(last)
            if mark - last >= SHORTEST or mark == end - start:
                ends.append(mark)
                last = mark
        found.append(ends)
    return found


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def chunk_ends(text: pa.Array) -> pa.Array:
    return pa.array([ends for data, at in blocks(text) for ends in cut(data, at)], pa.list_(pa.int32()))


def duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest id stays; exactly one row stays even
    if ids repeat or are null (a null id ranks lowest). A null text equals an
    empty one. An empty table gives an empty result; other columns are ignored.
    """
    texts = numbered(docs.select(F.col(f"`{id_col}`").alias("id"), as_bytes(text_col).alias("text")))

    def chunk(end: Column, i: Column) -> Column:
        start = F.when(i > 0, F.element_at("ends", F.greatest(i, F.lit(1)))).otherwise(0)
        return F.substring("text", start + 1, end - start)

    pieces = (
        texts.withColumn("ends", chunk_ends("text"))
        .select(ROW, "id", F.unhex(F.sha2("text", 256)).alias("sha"), F.transform("ends", chunk).alias("chunks"))
        .select(ROW, "id", "sha", F.posexplode("chunks").alias("seq", "chunk"))
        .withColumn("hash", digest(F.col("chunk")))
    )
    contents = pieces.select("hash", "chunk")
    shared = stored(contents.distinct().groupBy("hash").count().where("count > 1").select("hash"), "shared-hashes")
    per_hash = Window.partitionBy("hash").orderBy("chunk")
    clashes = stored(
        contents.join(shared, "hash", "left_semi").distinct().withColumn("number", F.row_number().over(per_hash)),
        "chunk-clashes",
    )
    recipes = stored(
        pieces.join(clashes, ["hash", "chunk"], "left")
        .select(ROW, "id", "sha", F.struct("seq", "hash", F.coalesce("number", F.lit(1)).alias("number")).alias("piece"))
        .groupBy(ROW, "id", "sha")
        .agg(F.sort_array(F.collect_list("piece")).alias("recipe")),
        "recipes",
    )
    groups = stored(
        recipes.groupBy("recipe")
        .agg(F.max(F.struct("id", ROW)).alias("keep"), F.count("*").alias("size"))
        .where("size > 1"),
        "equal-texts",
    )
    keep = F.coalesce(F.col("keep"), F.struct("id", ROW))
    return recipes.join(groups, "recipe", "left").select(
        ROW,
        F.col("id").alias(id_col),
        keep["id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (keep[ROW] == F.col(ROW)).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def deduplicated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    return without_rows(docs, duplicates(docs, id_col, text_col).where("not kept"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return duplicates(table(spark, folder, "documents")).drop(ROW)

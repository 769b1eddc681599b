"""SimHash near-duplicates: pigeonhole blocks find close fingerprints, Hamming distance verifies them.

Two 64-bit fingerprints that differ in at most three bits agree on at least
three of six blocks. Distinct fingerprints are therefore gathered under every
choice of three blocks (about 32 equal bits), compared within those buckets,
and joined into components. A bucket with too many fingerprints to compare
is linked through points between them instead, which loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.components import components
from vaultline.llm.rows import ROW, as_bytes, numbered, stored, table, without_rows

SEED = 42
MAX_BITS = 3
CROWDED = 2048
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """The SimHash of a text's word shingles: a bit is set if over half of the shingle hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(words_per_shingle, len(words)) - 1
    spans = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True))
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(spans), _HASHES_AT_ONCE):
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans[i : i + _HASHES_AT_ONCE]], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * set_bits > len(spans), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int) -> DataFrame:
    """Row number, id and fingerprint (as a signed long) of each document."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), words_per_shingle) for t in texts], pa.int64())

    rows = numbered(docs.select(F.col(f"`{id_col}`").alias("id"), as_bytes(text_col).alias("text")))
    return rows.select(ROW, "id", of("text").alias("fp"))


def block_masks(max_bits: int) -> list[int]:
    """Masks of every choice of ``max_bits`` out of twice as many blocks: one of them covers no differing bit."""
    edges = np.linspace(0, 64, 2 * max_bits + 1).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return [signed(sum(chosen)) for chosen in combinations(blocks, max_bits)]


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def joined_within(fps: np.ndarray, max_bits: int) -> np.ndarray:
    """For fingerprints of one bucket, the least index each is connected to through close pairs."""
    close = np.bitwise_count(fps[:, None] ^ fps[None, :]) <= max_bits
    label = np.arange(len(fps))
    while True:
        least = np.where(close, label[None, :], len(fps)).min(1)
        if (least == label).all():
            return label
        label = least


def links_in_buckets(max_bits: int, crowded: int):
    """A pass over (table, key, fp) sorted by bucket: links between close fingerprints, ``b`` null for crowded ones."""

    def out(a: np.ndarray, b: np.ndarray | None = None) -> pa.RecordBatch:
        b = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b)
        return pa.RecordBatch.from_arrays([pa.array(a), b], ["a", "b"])

    def linked(rows: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        fps, sizes = rows[:, 2], np.diff(starts)
        pairs = starts[:-1][sizes == 2]
        pairs = pairs[np.bitwise_count((fps[pairs] ^ fps[pairs + 1]).view(np.uint64)) <= max_bits]
        yield out(fps[pairs], fps[pairs + 1])
        for s, n in zip(starts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            bucket = fps[s : s + n]
            if n > crowded:
                yield out(bucket)
            else:
                label = joined_within(bucket.view(np.uint64), max_bits)
                moved = label != np.arange(n)
                yield out(bucket[moved], bucket[label[moved]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.empty((0, 3), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                rows = np.concatenate([rows, np.stack([c.to_numpy() for c in batch.columns], 1)])
            starts = np.flatnonzero(np.r_[len(rows) > 0, (rows[1:, :2] != rows[:-1, :2]).any(1)])
            if batch is None:
                starts = np.append(starts, len(rows))
            if len(starts) > 1:
                yield from linked(rows, starts)
            rows = rows[starts[-1] :] if len(starts) else rows
            if len(rows) > 2 * crowded:  # what stays is still crowded when its bucket ends
                yield out(rows[: -crowded - 1, 2])
                rows = rows[-crowded - 1 :]

    return run


def links_through_points(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all pairs within ``max_bits`` among the fingerprints ``a``.

    Any such pair has a point between it, near one and at most half the distance
    (rounded up) from the other. All that reach a point link to one fingerprint
    near it, so the number of links grows with the fingerprints, not their pairs.
    """

    def reached(bits: int) -> DataFrame:
        flips = [signed(sum(1 << i for i in c)) for n in range(bits + 1) for c in combinations(range(64), n)]
        around = F.transform(F.lit(flips), lambda m: F.col("a").bitwiseXOR(m))
        return crowded.select("a", F.explode(around).alias("point"))

    centres = reached(max_bits // 2).groupBy("point").agg(F.min("a").alias("b"))
    return reached(max_bits - max_bits // 2).join(centres, "point").where("a != b").select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_shingle: int = 3,
    max_bits: int = MAX_BITS,
    crowded: int = CROWDED,
) -> DataFrame:
    """One row per row of ``docs``: row number, id, ``fingerprint`` (hex), ``component_id`` and ``kept``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the least id that links reach, and one row of a component
    is kept: the one with that id. Texts without words (null, empty, blank) have
    fingerprint zero and are linked like others. Ids may repeat or be null: still
    one row is kept. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    distinct = prints.select("fp").distinct()
    masks = enumerate(block_masks(max_bits))
    keys = F.array(*[F.struct(F.lit(i).alias("t"), F.col("fp").bitwiseAND(F.lit(m)).alias("k")) for i, m in masks])
    buckets = distinct.select("fp", F.explode(keys).alias("x")).select(F.col("x.t").cast("long").alias("t"), "x.k", "fp")
    found = stored(
        buckets.repartition("t", "k")
        .sortWithinPartitions("t", "k")
        .mapInArrow(links_in_buckets(max_bits, crowded), "a long, b long"),
        "close-fingerprints",
    )
    between = links_through_points(found.where("b IS NULL").select("a").distinct(), max_bits)
    roots = components(found.where("b IS NOT NULL").union(between), "fingerprint-links")

    first = F.min(F.struct(F.col("id").isNull(), "id", ROW)).alias("first")
    classes = prints.groupBy("fp").agg(first).join(roots.withColumnRenamed("node", "fp"), "fp", "left")
    classes = stored(classes.select("fp", "first", F.coalesce("root", "fp").alias("root")), "fingerprint-classes")
    firsts = classes.groupBy("root").agg(F.min("first").alias("least"))
    members = stored(classes.join(firsts, "root").select("fp", "least"), "component-members")
    return prints.join(members, "fp").select(
        ROW,
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("least.id").alias("component_id"),
        (F.col(f"least.{ROW}") == F.col(ROW)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates."""
    return without_rows(docs, near_duplicates(docs, id_col, text_col).where("not kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the least document that its near-duplicate links reach."""
    return near_duplicates(table(spark, folder, "documents")).drop(ROW)

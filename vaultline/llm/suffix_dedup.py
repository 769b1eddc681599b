"""Removal of long byte strings that occur more than once, with suffix arrays built group by group.

Every window of ``length`` bytes is represented by its anchor: the place with
the least hash in its first part. Windows are equal only if their anchors are
followed by equal bytes, so windows meet in the task that their anchor's
following bytes name, in segments of a few hundred bytes; text whose anchors
occur once never moves. There a suffix array over the segments puts equal
windows next to each other.

The array is built over phrases, cut wherever the next bytes hash to a chosen
residue, with those bytes kept at the end of each phrase: no phrase then starts
with another, and sorting phrases by their bytes sorts the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.byte_blocks import Slices, blocks, mixed
from vaultline.llm.rows import ROW, as_bytes, numbered, stored, table
from vaultline.llm.suffix_array import suffix_array

LENGTH = 400
#: Bytes from an anchor on that all windows with this anchor hold.
SHARED = 150
GRAM = 16
PHRASE_BITS = 5
BUNDLE_BYTES = 1 << 20
#: Segments beyond this size of a group are compared window by window instead, over all tasks.
CROWDED_BYTES = 8 << 20


def anchored(data: np.ndarray, at: np.ndarray, length: int, shared: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first and last start (in the block), and the anchor's hash."""
    none = np.empty(0, np.int64)
    sizes = np.diff(at) - length + 1
    if not (sizes > 0).any():
        return none, none, none, none.astype(np.uint64)
    slices = Slices(data)
    least = slices.every(min(GRAM, shared)) >> np.uint64(32) << np.uint64(32)
    least |= np.arange(len(least), dtype=np.uint64)
    wide, span = length - shared + 1, 1
    while span * 2 <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if wide > span:
        least = np.minimum(least[: -(wide - span)], least[wide - span :])
    texts = np.flatnonzero(sizes > 0)
    starts = np.repeat(at[texts] - np.cumsum(sizes[texts]) + sizes[texts], sizes[texts]) + np.arange(sizes[texts].sum())
    text = np.repeat(texts, sizes[texts])
    anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    last = np.r_[first[1:], len(starts)] - 1
    return text[first], starts[first], starts[last], slices(anchor[first], anchor[first] + shared)


def repeated(segments: list[bytes], counts: np.ndarray, length: int) -> list[np.ndarray]:
    """For distinct segments, which windows (by start) occur again: in another, in itself, or as it occurs again."""
    data = np.frombuffer(b"".join(segments), np.uint8)
    sizes = np.array([len(s) for s in segments])
    ends = np.cumsum(sizes)
    slices, n = Slices(data), len(data)
    segment = np.repeat(np.arange(len(segments)), sizes)
    cut = np.flatnonzero(slices.every(GRAM) >> np.uint64(64 - PHRASE_BITS) == 0) if n >= GRAM else np.empty(0, np.int64)
    cut = cut[cut + GRAM <= ends[segment[cut]]]

    stop = np.minimum(np.append(cut, n)[1:] + GRAM, ends[segment[cut]])
    text = data.tobytes()
    phrases = [text[s:e] for s, e in zip(cut.tolist(), stop.tolist(), strict=True)]
    rank = {phrase: r for r, phrase in enumerate(sorted(set(phrases)), 1)}
    symbols = np.zeros(len(cut) + len(segments), np.int64)  # a zero ends each segment
    where = np.arange(len(cut)) + segment[cut]
    symbols[where] = [rank[p] for p in phrases]
    position = np.full(len(symbols), -1)
    position[where] = cut
    order = position[suffix_array(symbols)]
    order = order[order >= 0]
    common = common_prefixes(data, order, ends[segment[order]], length)
    sorted_at = np.empty(n + 1, np.int64)
    sorted_at[order] = np.arange(len(order))

    starts = np.flatnonzero(np.arange(n) + length <= ends[segment])
    following = np.append(cut, n + length)[np.searchsorted(cut, starts)]
    whole = following + GRAM > starts + length  # no phrase starts inside: the window itself is the key
    key = np.empty(len(starts), np.uint64)
    key[whole] = slices(starts[whole], starts[whole] + length)
    before = np.where(whole, -1, following - starts)
    by_offset = np.argsort(before, kind="stable")
    edges = np.searchsorted(before[by_offset], np.arange(length + 1))
    for offset in np.flatnonzero(np.diff(edges)):
        some = by_offset[edges[offset] : edges[offset + 1]]
        alike = np.cumsum(common < length - offset)  # suffixes that agree on what the window has of them
        same = alike[sorted_at[following[some]]].astype(np.uint64)
        key[some] = mixed(slices(starts[some], following[some]) + mixed(same << np.uint64(16) | np.uint64(offset + 1)))
    _, inverse, times = np.unique(key, return_inverse=True, return_counts=True)
    again = (times[inverse] > 1) | (counts[segment[starts]] > 1)
    return np.split(again, np.searchsorted(starts, ends[:-1]))


def common_prefixes(data: np.ndarray, order: np.ndarray, ends: np.ndarray, most: int) -> np.ndarray:
    """How many bytes, up to ``most``, each suffix in order shares with the one before it."""
    common = np.zeros(len(order), np.int64)
    room = np.minimum(np.minimum(ends[1:] - order[1:], ends[:-1] - order[:-1]), most)
    open_ = np.arange(1, len(order))
    padded = np.concatenate([data, np.zeros(32, np.uint8)])
    step = np.arange(32)
    while len(open_):  # 32 bytes at a time, for those that still agree
        a, b = order[open_] + common[open_], order[open_ - 1] + common[open_]
        equal = padded[a[:, None] + step] == padded[b[:, None] + step]
        more = np.where(equal.all(1), 32, equal.argmin(1))
        common[open_] += more
        open_ = open_[(more == 32) & (common[open_] < room[open_ - 1])]
    common[1:] = np.minimum(common[1:], room)
    return common


def ranges(again: np.ndarray) -> list[int]:
    """First and last (exclusive) index of each run of true values, one after another."""
    return np.flatnonzero(np.diff(np.r_[False, again, False].astype(np.int8))).tolist()


def compared(length: int):
    """A pass over (key, segment, n) sorted by key: each segment's digest and its repeated windows as ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[int] = []
        segments: list[bytes] = []
        counts: list[int] = []

        def done(until: int) -> pa.RecordBatch:
            some, n = segments[:until], np.array(counts[:until])
            found = [ranges(x) for x in repeated(some, n, length)]
            del keys[:until], segments[:until], counts[:until]
            marks = [pa.array([xxhash.xxh3_128_digest(s) for s in some], pa.binary()), pa.array(found, pa.list_(pa.int32()))]
            return pa.RecordBatch.from_arrays(marks, ["digest", "again"])

        size = 0
        for batch in batches:
            for key, segment, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > BUNDLE_BYTES and key != keys[-1]:  # a group's segments stay together
                    yield done(len(keys))
                    size = 0
                keys.append(key)
                segments.append(segment)
                counts.append(n)
                size += len(segment)
        if keys:
            yield done(len(keys))

    return run


_PIECES = pa.struct([("key", pa.int64()), ("first", pa.int32()), ("segment", pa.binary())])


def _segments(length: int, shared: int, texts: pa.Array, once: pa.Array | None) -> pa.Array:
    """Per text, its runs of windows; with ``once``, only other runs than those (by start), with their bytes."""
    out = []
    unique = iter(once.to_pylist()) if once is not None else None
    for data, at in blocks(texts):
        found: list[list[tuple]] = [[] for _ in at[1:]]
        raw = data.tobytes() if once is not None else b""
        skip = [set(next(unique) or ()) for _ in at[1:]] if once is not None else [()] * (len(at) - 1)
        text, first, last, key = anchored(data, at, length, shared)
        for t, s, e, k, start in zip(*(x.tolist() for x in (text, first, last, key.view(np.int64), first - at[text])), strict=True):
            if start not in skip[t]:
                found[t].append((k, start, raw[s : e + length] or None))
        out += [[dict(zip(("key", "first", "segment"), f, strict=True)) for f in some] for some in found]
    return pa.array(out, pa.list_(_PIECES))


def cut(text: bytes, again: list[int], length: int) -> dict:
    """``text`` without the windows that start in the given ranges, and the spans that went."""
    depth = np.zeros(len(text) + 1, np.int32)
    np.add.at(depth, again[::2], 1)
    np.add.at(depth, np.array(again[1::2], np.int64) - 1 + length, -1)
    gone = np.cumsum(depth[:-1]) > 0
    spans = ranges(gone)
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
    return {"kept": kept, "removed": [{"start": s, "end": e} for s, e in zip(spans[::2], spans[1::2], strict=True)]}


def crowded_windows(segments: DataFrame, length: int) -> DataFrame:
    """What ``compared`` finds, for groups too large for a task: every window's digest is counted over all tasks."""

    @F.arrow_udf("array<binary>")
    def digests(texts: pa.Array) -> pa.Array:
        every = ((t, range(len(t) - length + 1)) for t in texts.to_pylist())
        return pa.array([[xxhash.xxh3_128_digest(t[i : i + length]) for i in starts] for t, starts in every], pa.list_(pa.binary()))

    @F.arrow_udf("array<int>")
    def repeats(sizes: pa.Array, once: pa.Array) -> pa.Array:
        out = []
        for size, unique in zip(sizes.to_pylist(), once.to_pylist(), strict=True):
            again = np.ones(size - length + 1, bool)
            again[unique or []] = False
            out.append(ranges(again))
        return pa.array(out, pa.list_(pa.int32()))

    each = segments.select("digest", "n", F.posexplode(digests("segment")).alias("at", "window"))
    total = each.groupBy("window").agg(F.sum("n").alias("n"), F.min("digest").alias("digest"), F.min("at").alias("at"))
    once = total.where("n = 1").groupBy("digest").agg(F.collect_list("at").alias("once"))
    found = segments.select("digest", F.length("segment").alias("size")).join(once, "digest", "left")
    return found.select("digest", repeats("size", "once").alias("again"))


def without_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = LENGTH,
    shared: int = SHARED,
    crowded_bytes: int = CROWDED_BYTES,
) -> DataFrame:
    """Per row of ``docs``: id, ``n_bytes``, ``kept`` bytes and the ``removed`` byte spans.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else, in the same text or another; all occurrences go, and none
    cross texts. Null counts as empty; shorter texts stay whole; repeated rows
    count as texts of their own. An empty table gives an empty result.
    """
    rows = numbered(docs.select(F.col(f"`{id_col}`").alias("id"), as_bytes(text_col).alias("text")))
    piece = "array<struct<key:long,first:int,segment:binary>>"

    @F.arrow_udf(piece)
    def every(texts: pa.Array) -> pa.Array:
        return _segments(length, shared, texts, None)

    @F.arrow_udf(piece)
    def others(texts: pa.Array, once: pa.Array) -> pa.Array:
        return _segments(length, shared, texts, once)

    anchors = rows.select(ROW, F.explode(every("text")).alias("p")).select(ROW, "p.key", "p.first").groupBy("key")
    once = anchors.agg(F.count("*").alias("n"), F.min(ROW).alias(ROW), F.min("first").alias("first")).where("n = 1")
    once = stored(once.groupBy(ROW).agg(F.collect_list("first").alias("once")), "unique-anchors")
    pieces = rows.join(once, ROW, "left").select(ROW, F.explode(others("text", "once")).alias("p")).select(ROW, "p.*")
    pieces = stored(pieces, "repeated-anchors")

    @F.arrow_udf("binary")
    def digest(segments: pa.Array) -> pa.Array:
        return pa.array([xxhash.xxh3_128_digest(s.as_py()) for s in segments], pa.binary())

    distinct = pieces.groupBy("key", "segment").agg(F.count("*").alias("n"))
    sizes = distinct.groupBy("key").agg(F.sum(F.length("segment")).alias("size"))
    crowded = stored(sizes.where(F.col("size") > crowded_bytes).select("key"), "crowded-anchors")
    usual = distinct.join(crowded, "key", "left_anti").repartition("key").sortWithinPartitions("key")
    marks = usual.mapInArrow(compared(length), "digest binary, again array<int>").union(
        crowded_windows(distinct.join(crowded, "key", "left_semi").withColumn("digest", digest("segment")), length)
    )
    marks = stored(marks.where(F.size("again") > 0), "repeated-windows")
    found = pieces.select(ROW, "first", digest("segment").alias("digest")).join(marks, "digest")
    moved = F.transform("again", lambda x: x + F.col("first"))
    found = stored(found.groupBy(ROW).agg(F.flatten(F.collect_list(moved)).alias("again")), "repeats")

    @F.arrow_udf("kept binary, removed array<struct<start:int,end:int>>")
    def rest(texts: pa.Array, again: pa.Array) -> pa.Array:
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        some = [cut(t.as_py(), a.as_py() or [], length) for t, a in zip(texts, again, strict=True)]
        return pa.array(some, pa.struct([("kept", pa.binary()), ("removed", spans)]))

    out = rows.join(found, ROW, "left").select("id", F.octet_length("text").alias("n_bytes"), rest("text", "again").alias("x"))
    return out.select(F.col("id").alias(id_col), F.col("n_bytes").cast("long"), "x.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: bytes, how many and how many runs of them repeat elsewhere, and a digest of the rest."""
    found = without_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )

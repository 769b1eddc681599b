"""Benchmark decontamination with suffix arrays over the training text.

Each task builds a suffix array of its shard's words, down to the depth of a
window, and binary-searches the windows that start at every word of every
benchmark item. Hits at consecutive words of both join into the longest verbatim
matches, with their place in the document and in the item. Words that
no benchmark item has end a suffix, so only text that could match is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.byte_blocks import blocks, flat, words
from vaultline.llm.rows import ROW, as_bytes, numbered, stored, table, without_rows

WINDOW = 10
ITEM_BYTES = 1 << 24
MATCH = "array<struct<item:string, doc_word:int, item_word:int, words:int>>"


class TestSuffixes:
    """The distinct windows of a set of items, as sorted-key queries, and where each item has them."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        hashes, at = words(*flat(pa.array([(text or "").encode() for _, text in items], pa.binary())))
        self.names, self.window = [name for name, _ in items], window
        self.vocabulary = np.unique(hashes)
        ids = np.searchsorted(self.vocabulary, hashes).astype(np.int64) + 1
        known: dict[tuple[int, ...], int] = {}
        #: Each item's windows in order, and per window its first place in each item that has it.
        self.of_item: list[list[int]] = []
        self.first: list[dict[int, int]] = []
        for item, (s, e) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
            text = ids[s:e].tolist()
            starts = range(max(1, len(text) - window + 1) if text else 0)
            self.of_item.append([known.setdefault(tuple(text[i : i + window]), len(known)) for i in starts])
            self.first += [{} for _ in range(len(known) - len(self.first))]
            for i, w in enumerate(self.of_item[-1]):
                self.first[w].setdefault(item, i)
        self.sizes = np.array([len(w) for w in known], np.int64)
        self.least, self.most = (
            suffix_keys(np.array([(*w, *[pad] * (window - len(w))) for w in known], np.int64).reshape(-1, window))
            for pad in (0, (1 << 32) - 1)
        )

    def chained(self, windows: np.ndarray, where: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Hits by place in the shard, joined per item: (place, item, item's word, words) of each match.

        A match goes on while the next word starts the item's next window. Hits that
        share an item are followed one by one, not in pairs with all its places.
        """
        going: dict[int, list[int]] = {}

        def match(item: int) -> tuple[int, int, int, int]:
            last, at, start = going[item]
            begun = at - (last - start)
            return start, item, begun, last - start + int(self.sizes[self.of_item[item][at]])

        for w, place in zip(windows.tolist(), where.tolist(), strict=True):
            for item, first in self.first[w].items():
                if item in going:
                    last, at, start = going[item]
                    if place == last + 1 and self.of_item[item][at + 1 : at + 2] == [w]:
                        going[item] = [place, at + 1, start]
                        continue
                    yield match(item)
                going[item] = [place, first, place]
        yield from map(match, going)

    def matches(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word counts of a shard's texts, and (text, word, item, item's word, words) of each match."""
        hashes, first_word = words(data, at)
        counts = np.diff(first_word)
        none = np.empty((0, 5), np.int64)
        if not len(self.sizes) or not len(hashes):
            return counts, none
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.where(self.vocabulary[place] == hashes, place + 1, 0)
        text_of = np.repeat(np.arange(len(counts)), counts)
        shard = np.zeros(len(hashes) + len(counts) + self.window, np.int64)  # a zero after each text
        at_word = np.arange(len(hashes)) + text_of
        shard[at_word] = known
        stops = np.flatnonzero(shard == 0)
        suffixes = at_word[stops[np.searchsorted(stops, at_word)] - at_word >= self.sizes.min()]
        keys = suffix_keys(shard[suffixes[:, None] + np.arange(self.window)])
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]  # the shard's suffix array

        low, high = np.searchsorted(keys, self.least), np.searchsorted(keys, self.most, "right")
        hits = np.repeat(np.arange(len(low)), high - low)
        if not len(hits):
            return counts, none
        where = suffixes[np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange(len(hits))]
        order = np.argsort(where, kind="stable")
        found = np.array(list(self.chained(hits[order], where[order])), np.int64)
        place, item, item_word, length = found[np.argsort(found[:, 0], kind="stable")].T
        text = text_of[np.searchsorted(at_word, place)]
        return counts, np.stack([text, place - text - first_word[text], item, item_word, length], 1)


def suffix_keys(ids: np.ndarray) -> np.ndarray:
    """Rows of word ids as byte strings that sort like the rows."""
    return np.ascontiguousarray(ids.astype(">u4")).view(f"S{4 * ids.shape[1]}").ravel()


def matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """One row per row of ``docs``: row number, id, ``n_words`` and its longest verbatim ``matches`` with items.

    A match has at least ``window`` words, or all words of a shorter item. Null
    and empty texts have no words and match nothing; an item without an id is
    matched and named null. Items go out in blocks of about ITEM_BYTES, one after
    another, so that neither the driver nor a task holds the whole benchmark. Where
    an item repeats itself, a match may come in parts. Empty tables give no matches
    or rows.
    """
    rows = numbered(docs.select(F.col(f"`{id_col}`").alias("id"), as_bytes(text_col).alias("text")))
    items = benchmark.select(F.col(f"`{item_col}`").cast("string").alias("item"), F.col(f"`{item_text_col}`").alias("text"))

    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, -(-size // ITEM_BYTES))

    def scanned(number: int) -> DataFrame:
        mine = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == number)
        block = docs.sparkSession.sparkContext.broadcast(TestSuffixes([tuple(x) for x in mine.collect()], window))

        @F.arrow_udf(f"n_words long, matches {MATCH}")
        def search(texts: pa.Array) -> pa.Array:
            counts, found = [], []
            for data, at in blocks(texts):
                n, rows = block.value.matches(data, at)
                by_text = np.searchsorted(rows[:, 0], np.arange(len(n) + 1)).tolist()
                named = [dict(zip(_FIELDS, (block.value.names[i], d, q, w), strict=True)) for _, d, i, q, w in rows.tolist()]
                counts += n.tolist()
                found += [named[s:e] for s, e in zip(by_text[:-1], by_text[1:], strict=True)]
            return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, _MATCHES)], ["n_words", "matches"])

        found = rows.select(ROW, "id", search("text").alias("x")).select(ROW, "id", "x.n_words", "x.matches")
        if n_blocks > 1:
            found = stored(found, "benchmark-matches")
            block.destroy()
        return found

    found = [scanned(number) for number in range(n_blocks)]
    if len(found) > 1:
        every = reduce(DataFrame.union, found).groupBy(ROW, "id")
        found = [every.agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))]
    return found[0].withColumnRenamed("id", id_col)


_FIELDS = ["item", "doc_word", "item_word", "words"]
_MATCHES = pa.list_(pa.struct([("item", pa.string()), *((name, pa.int32()) for name in _FIELDS[1:])]))


def decontaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    return without_rows(docs, matches(docs, benchmark, id_col, text_col).where(F.size("matches") > 0))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: words, words inside a benchmark passage, and the items those passages come from."""
    found = matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = F.flatten(F.transform("matches", lambda m: F.sequence(m["doc_word"], m["doc_word"] + m["words"] - 1)))
    items = F.array_sort(F.array_distinct(F.array_compact(F.col("matches.item"))))
    return found.select(
        "doc_id",
        "n_words",
        F.size(F.array_distinct(hit)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        F.array_max(F.col("matches.words")).alias("longest_match"),
    )

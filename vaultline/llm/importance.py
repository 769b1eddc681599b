"""Importance resampling: draw the documents whose words are distributed most like those of a target text.

Every run of one or two words is a feature, hashed into a bucket by its CRC-32.
How much more frequent a bucket is in the target than in the corpus gives its
gain, and a document's weight is the mean gain of its features. Seeded Gumbel
noise on top turns "take the highest" into a draw without replacement with
probabilities in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm.byte_blocks import blocks, word_spans
from vaultline.llm.crc import crc32s
from vaultline.llm.rows import ROW, as_bytes, numbered, stored, table, without_rows

BUCKETS = 10_000
#: Features are runs of up to so many words.
MOST_WORDS = 2
#: Documents with fewer words are weighed but never drawn.
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
_WORDS_AT_ONCE = 1 << 17


def features(data: np.ndarray, at: np.ndarray, buckets: int, most_words: int) -> tuple[np.ndarray, Iterator]:
    """Words per text of a block, and its features piece by piece: the text and the bucket of each."""
    lower, starts, ends = word_spans(data, at)
    counts = np.diff(np.searchsorted(starts, at))
    text_of = np.repeat(np.arange(len(counts)), counts)
    sizes = ends - starts
    stops = np.cumsum(sizes + 1)  # of the words joined by one space, the space included
    joined = np.full(stops[-1] if len(stops) else 0, ord(" "), np.uint8)
    letters = np.ones(len(joined), bool)
    letters[stops - 1] = False
    inside = np.zeros(len(lower) + 1, np.int8)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    joined[letters] = lower[np.cumsum(inside[:-1], dtype=np.int8) > 0]

    def pieces() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for first in range(0, len(starts), _WORDS_AT_ONCE):
            for more in range(most_words):
                word = np.arange(first, min(first + _WORDS_AT_ONCE, len(starts) - more))
                word = word[text_of[word] == text_of[word + more]]
                if len(word):
                    yield text_of[word], crc32s(joined, (stops - sizes - 1)[word], (stops - 1)[word + more]) % buckets

    return counts, pieces()


def bucket_counts(docs: DataFrame, text_col: str, buckets: int, most_words: int) -> DataFrame:
    """How many features of all texts fall into each ``bucket``; tasks add up their own before anything moves."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for data, at in blocks(batch.column(0)):
                for _, bucket in features(data, at, buckets, most_words)[1]:
                    total += np.bincount(bucket, minlength=buckets)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["bucket", "n"])

    counted = docs.select(as_bytes(text_col).alias("text")).mapInArrow(count, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text_col: str, target_text_col: str, buckets: int, most_words: int) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its smoothed share in the target over that in the corpus, floored."""
    ours = bucket_counts(docs, text_col, buckets, most_words).withColumnRenamed("n", "s")
    theirs = bucket_counts(target, target_text_col, buckets, most_words).withColumnRenamed("n", "t")
    both = docs.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
    both = both.join(ours, "bucket", "left").join(theirs, "bucket", "left").fillna(0)
    s, t, n = F.col("s").cast("double"), F.col("t").cast("double"), float(buckets)
    every = Window.partitionBy()  # one row per bucket
    ratio = (t + 1) * (F.sum(s).over(every) + n) / ((s + 1) * (F.sum(t).over(every) + n))
    found = both.select("bucket", F.floor(1000 * F.log(ratio)).alias("gain")).toPandas()
    return found.sort_values("bucket")["gain"].to_numpy(np.int64)


def weighed(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    buckets: int = BUCKETS,
    most_words: int = MOST_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Per row of ``docs``: row number, id, ``n_words``, ``n_features``, ``weight`` and ``score``.

    A null text has no words, and a document without words weighs 0. Noise
    depends on seed and id alone, so rows that share an id share it; a null id
    counts as an empty one. Other columns are ignored, and an empty target gives
    every bucket the weight that smoothing leaves.
    """
    gains = bucket_gains(docs, target, text_col, target_text_col, buckets, most_words)

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        found = [np.empty((3, 0), np.int64)]
        for data, at in blocks(texts):
            words, pieces = features(data, at, buckets, most_words)
            number, total = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
            for text, bucket in pieces:
                number += np.bincount(text, minlength=len(words))
                total += np.bincount(text, gains[bucket], len(words)).astype(np.int64)
            found.append(np.stack([words, number, total // np.maximum(number, 1)]))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.hstack(found)], ["n_words", "n_features", "weight"])

    rows = numbered(docs.select(F.col(f"`{id_col}`").alias("id"), as_bytes(text_col).alias("text")))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    found = rows.select(ROW, "id", noise.alias("noise"), weigh("text").alias("x"))
    return found.select(ROW, F.col("id").alias(id_col), "x.*", (F.col("x.weight") + F.col("noise")).alias("score"))


def ranked(scores: DataFrame, id_col: str = "doc_id", percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``scores`` with ``rank``: 1, 2, 3... for the drawn share of documents with enough words, null for the others.

    The highest scores are drawn, of equal ones the smaller ids; null ids come
    last. No task ranks all documents: the few thousand different scores are
    counted and summed up, and documents are ordered only among equal scores,
    where the noise leaves at most a few in ten thousand.
    """
    enough = F.col("n_words") >= least_words
    levels = scores.where(enough).groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        "score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"), F.sum("n").over(Window.partitionBy()).alias("every")
    )
    peers = Window.partitionBy("score", enough).orderBy(F.col(f"`{id_col}`").asc_nulls_last())
    rank = F.col("above") + F.row_number().over(peers)
    drawn = enough & (rank * 100 <= F.col("every") * percent)
    out = scores.join(F.broadcast(levels), "score", "left").withColumn("rank", F.when(drawn, rank))
    return out.select(*scores.columns, "rank")


def resampled(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of a stored table ``docs`` that are drawn; its columns stay as they are."""
    scores = stored(weighed(docs, target, id_col, text_col), "importance")
    return without_rows(docs, ranked(scores, id_col).where("rank IS NULL"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its weight towards the benchmark's distribution, and its rank if it is drawn."""
    scores = weighed(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return ranked(stored(scores, "importance")).select("doc_id", "n_features", "weight", "score", "rank", "n_words")

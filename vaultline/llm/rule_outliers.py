"""Quality rules with an isolation forest: documents whose rule statistics are unlike the others' are rejected.

Fixed rules turn down texts that are too short or mostly repeat themselves. For
the rest, a forest of random splits over the same statistics measures how early
a document is isolated, and labelled documents decide from which anomaly on one
is rejected. Each tree draws its splits from a few documents, as the method has
it; how many documents each split leaves together is counted over all of them,
and every labelled document has its say in the threshold. Texts are read once;
all later steps work on a few counts per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.isolation_forest import SAMPLE, TREES, Forest, grow
from vaultline.llm.rows import ROW, as_bytes, numbered, stored, table, without_rows
from vaultline.llm.rule_statistics import NAMES, statistics

LEAST_WORDS = 10
#: Percent of the words that may lie in repeated runs.
MOST_REPEATED = 20
#: Anomalies are rounded to so many digits, so that few levels are compared however many documents have labels.
DIGITS = 4
#: Share of good labelled documents that the calibrated threshold may cost.
MOST_LOST = 0.01
#: Shares count as if a text had so many ordinary words more, so that short texts don't stand out by chance.
_ORDINARY_WORDS, _WORD_CHARS, _LETTERS = 50, 5.0, 0.97


def shares(counts: np.ndarray) -> np.ndarray:
    """Per document: word length, and shares of signs, letters and repeated words."""
    words, chars, symbols, _, repeated, letters = counts.astype(float).T
    more, more_chars = _ORDINARY_WORDS, _ORDINARY_WORDS * _WORD_CHARS
    return np.stack([
        (chars + more_chars) / (words + more), symbols / (chars + more_chars),
        (letters + _LETTERS * more_chars) / (chars + more_chars), repeated / (words + more),
    ], 1)


def threshold(levels: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """From which anomaly on to reject: where most bad and fewest good labelled documents lie, at most MOST_LOST of these.

    ``levels`` rise; ``good`` and ``bad`` say how many labelled documents lie on each.
    """
    lost, caught = (np.cumsum(n[::-1])[::-1] / max(n.sum(), 1) for n in (good, bad))
    gain = np.where(lost <= MOST_LOST, caught - lost, -1)
    return float(levels[np.argmax(gain)]) if gain.size and gain.max() > 0 else np.inf


def forest_over(counted: DataFrame) -> Forest:
    """A forest whose splits are drawn from a few rows and weighed with all of them."""
    n = counted.count()
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < (1 << 30) * min(1.0, TREES * SAMPLE / max(n, 1))
    some = counted.where(drawn).select("id", *NAMES).toPandas().sort_values(["id", *NAMES])
    forest = grow(shares(some[list(NAMES)].to_numpy()))

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(forest.level.size, np.int64)
        for batch in batches:
            total += forest.counts(shares(np.stack([c.to_numpy() for c in batch.columns], 1))).ravel()
        node = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(total[node])], ["node", "n"])

    found = counted.select(*NAMES).mapInArrow(ends, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(forest.level.size, np.int64)
    counts[found["node"].to_numpy()] = found["n"].to_numpy()
    return forest.weighed(counts.reshape(forest.level.shape))


def anomaly_by(forest: Forest) -> Column:
    """Each row's anomaly from its counts."""

    @F.arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        return pa.array(np.round(forest.anomaly(shares(np.stack([c.to_numpy() for c in columns], 1))), DIGITS))

    return score(*NAMES)


def calibrated(counted: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> tuple[Forest, float] | None:
    """A forest over all documents and its threshold by all labelled ones; None if these lack a class."""
    known = labels.where(F.col(f"`{label_col}`").isNotNull()).groupBy(F.col(f"`{id_col}`").alias("id"))
    known = counted.join(known.agg((F.min(f"`{label_col}`").cast("int") == 1).alias("good")), "id")
    if known.select("good").distinct().count() < 2:
        return None
    forest = forest_over(counted)
    levels = known.select("good", anomaly_by(forest).alias("level")).groupBy("level")
    levels = levels.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas().sort_values("level")
    return forest, threshold(*(levels[c].to_numpy() for c in ("level", "good", "bad")))


def judged(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Per row of ``docs``: row number, id, the counts in NAMES, ``base_failed``, ``kept`` and ``anomaly``.

    A document is kept if it passes the fixed rules and its anomaly stays below
    the threshold learnt from ``labels`` (1: good). A null text has no words and
    fails. Labels without an id or a value are ignored; without labelled
    documents of both classes only the fixed rules count and ``anomaly`` is null.
    Repeated rows are judged alike, other columns are ignored, and an empty table
    gives an empty result.
    """

    @F.arrow_udf(", ".join(f"{c} long" for c in NAMES))
    def counts(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(c) for c in statistics(texts).T], list(NAMES))

    rows = numbered(docs.select(F.col(f"`{id_col}`").alias("id"), as_bytes(text_col).alias("text")))
    counted = stored(rows.select(ROW, "id", counts("text").alias("c")).select(ROW, "id", "c.*"), "rule-statistics")
    model = calibrated(counted, labels, id_col, label_col)
    least, anomaly = np.inf, F.lit(None).cast("double")
    if model is not None:
        forest, least = model
        anomaly = anomaly_by(forest)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    usual = F.coalesce(F.col("anomaly") < float(least), F.lit(True))
    out = counted.withColumn("anomaly", anomaly).withColumn("base_failed", failed)
    return out.select(ROW, F.col("id").alias(id_col), *NAMES, "base_failed", (~failed & usual).alias("kept"), "anomaly")


def usual_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of a stored table ``docs`` that are kept; its columns stay as they are."""
    return without_rows(docs, judged(docs, labels).where("not kept"))


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    found = judged(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return found.select("doc_id", *NAMES[:5], "base_failed", "kept", "n_letters", "anomaly")

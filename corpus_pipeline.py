"""From raw documents to training tokens: reject, deduplicate, decontaminate, encode.

Each stage reads what the one before it wrote, so a run that loses executors
repeats part of one stage. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.llm import byte_bpe, contamination, exact_dedup, quality, simhash
from vaultline.llm.rows import stored, table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, accepts."""
    return quality.good_documents(docs, table(spark, sf_dir, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.deduplicated(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ``benchmark``."""
    return contamination.decontaminated(docs, table(spark, sf_dir, "benchmark"))


def training_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Id and token ids of each document, and whether they decode to its exact text."""
    return byte_bpe.verified_tokens(docs)


STAGES = [
    ("quality", good_quality),
    ("exact-dedup", distinct_texts),
    ("near-dedup", distinct_fingerprints),
    ("decontamination", unseen_by_benchmarks),
    ("tokens", training_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; returns the tokens of the documents that stay."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

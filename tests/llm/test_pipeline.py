"""The corpus pipeline on tables with odd rows."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.llm.conftest import LONG, TEXTS
from vaultline.llm.rows import ROW, numbered, stored, without_rows
from vaultline.workspace import checkpoint_root


def test_stages_keep_columns_and_one_copy(spark, odd, store):
    folder = f"{checkpoint_root(spark)}/corpus-{os.urandom(6).hex()}"
    odd.write.parquet(f"{folder}/documents.parquet")
    store("labels", [(1, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    store("benchmark", [(1, LONG[100:300])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = odd
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema == odd.schema
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = [r.doc_id for r in rows]
    assert 2 in ids and 1 not in ids and not {6, 7} & set(ids) and all(r.exact for r in rows)
    assert len(ids) < len({t or "" for _, t in TEXTS})


def test_row_numbers_hold_when_cores_change(spark, store):
    docs = store("documents", [(i,) for i in range(40)], "doc_id long")
    cores = "spark.sql.leafNodeDefaultParallelism"  # splits follow it as they follow the cores of a cluster
    try:
        spark.conf.set(cores, "8")
        dropped = stored(numbered(docs).where("doc_id % 3 = 0").select(ROW), "dropped")
        spark.conf.set(cores, "1")
        assert {r.doc_id for r in without_rows(docs, dropped).collect()} == {i for i in range(40) if i % 3}
    finally:
        spark.conf.unset(cores)

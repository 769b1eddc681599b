"""The jobs over a folder of tables: every digest and count against plain Python, on odd rows and on empty tables."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter

import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe

from tests.llm.conftest import LONG, SCHEMA, SHARED, TEXTS
from vaultline.llm import byte_bpe, contamination, exact_dedup, importance, line_runs, quality, rule_outliers
from vaultline.llm import secret_scan, simhash, suffix_dedup, unit_dedup, warc
from vaultline.workspace import checkpoint_root

ITEMS = [(1, SHARED), (20, "word"), (3, None), (20, LONG[3000:3200]), (None, LONG[3100:3300])]
PAGES = [(3, "u", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (4, "u", ""), (5, "u", LONG)]
JOBS = [
    exact_dedup.exact_duplicates, quality.document_quality, secret_scan.document_secrets, contamination.contaminated_documents,
    simhash.near_duplicate_documents, suffix_dedup.documents_without_repeats, warc.archived_pages,
    line_runs.documents_without_repeated_runs, unit_dedup.documents_without_repeated_lines, byte_bpe.document_tokens,
    importance.documents_like_benchmark, rule_outliers.documents_by_rules,
]


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _folder(spark, full: bool) -> str:
    root = f"{checkpoint_root(spark)}/corpus-{os.urandom(6).hex()}"
    docs = [(i, t, "en", None, -n, 7, "x") for n, (i, t) in enumerate(TEXTS)]
    labels = [(1, 1), (6, 1), (12, 0)]
    tables = {"documents": (docs, SCHEMA), "benchmark": (ITEMS, "item_id long, text string"),
              "pages": (PAGES, "page_id long, url string, html string"), "labels": (labels, "doc_id long, quality int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows if full else [], schema).coalesce(2).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def folder(spark):
    return _folder(spark, True)


def test_empty_tables_give_empty_results(spark):
    root = _folder(spark, False)
    assert [job(spark, root).count() for job in JOBS] == [0] * len(JOBS)


def test_equal_texts(spark, folder):
    texts = Counter(t or "" for _, t in TEXTS)
    keep = {text: max((i for i, t in TEXTS if (t or "") == text and i is not None), default=None) for text in texts}
    want = Counter((i, keep[t or ""], texts[t or ""], sha(t or "")) for i, t in TEXTS)
    rows = exact_dedup.exact_duplicates(spark, folder).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == want
    assert sum(r.kept for r in rows) == len(texts)


def test_benchmark_words_and_items(spark, folder):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = Counter()
    for i, text in TEXTS:
        has, hit, items = words(text), set(), set()
        for item, passage in ITEMS:
            whole = words(passage)
            for window in (whole[k : k + 10] for k in range(max(1, len(whole) - 9) if whole else 0)):
                for k in range(len(has) - len(window) + 1):
                    if has[k : k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        items |= set() if item is None else {str(item)}
        want[i, len(has), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)] += 1
    got = contamination.contaminated_documents(spark, folder).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got) == want


def test_repeated_bytes(spark, folder):
    texts = [(t or "").encode() for _, t in TEXTS]
    times, want = Counter(t[k : k + 400] for t in texts for k in range(len(t) - 399)), Counter()
    for (i, _), t in zip(TEXTS, texts, strict=True):
        gone = bytearray(len(t))
        for k in range(len(t) - 399):
            if times[t[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        want[i, len(t), sum(gone), len(re.findall(b"\1+", gone)), sha(kept)] += 1
    assert Counter(map(tuple, suffix_dedup.documents_without_repeats(spark, folder).collect())) == want


def test_archived_pages(spark, folder):
    first = {}
    for i, _, html in sorted(PAGES, key=lambda p: p[0]):
        first.setdefault(html or "", i)
    digest = lambda html: base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    want = {
        (i, len((h or "").encode()), digest(h or ""), *(("response", None) if first[h or ""] == i else ("revisit", first[h or ""])))
        for i, _, h in PAGES
    }
    assert set(map(tuple, warc.archived_pages(spark, folder).collect())) == want


def test_tokens(spark, folder):
    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))
    coder = tiktoken.Encoding("x", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    ids = [coder.encode_ordinary(t or "") for _, t in TEXTS]
    want = Counter((i, len(x), sha(",".join(map(str, x))), sha(t or "")) for (i, t), x in zip(TEXTS, ids, strict=True))
    assert Counter(map(tuple, byte_bpe.document_tokens(spark, folder).collect())) == want

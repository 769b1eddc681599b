"""Importance resampling, rule outliers and hard negatives on small tables, against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.conftest import LONG, SHARED, TEXTS
from vaultline.llm import crc, importance, rule_outliers
from vaultline.llm.hard_negatives import hard_negatives
from vaultline.llm.rows import ROW

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_crc_of_slices_of_any_length():
    draw = np.random.default_rng(1)
    data = draw.integers(0, 256, 6000).astype(np.uint8)
    sizes = np.array([1, 2, 3, 4, 5, 255, 256, 257, 511, 512, 513, 1030, 5000, *draw.integers(1, 900, 200)])
    starts = draw.integers(0, len(data) - sizes + 1)
    want = [zlib.crc32(data[s : s + n].tobytes()) for s, n in zip(starts, sizes, strict=True)]
    assert crc.crc32s(data, starts, starts + sizes).tolist() == want


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(f.encode()) % 100 for f in (*words, *map(" ".join, zip(words, words[1:])))]


def test_documents_like_the_target_are_drawn(odd, none, store):
    """Also with a word longer than the CRC table and rows that share an id or have none."""
    target = [(1, f"{SHARED} line"), (2, None), (3, "a" * 2000)]
    target = store("benchmark", target, "item_id long, text string")
    corpus = Counter(f for _, text in TEXTS for f in features(text)[1])
    wanted = Counter(f for r in target.collect() for f in features(r.text)[1])
    ours, theirs = corpus.total() + 100, wanted.total() + 100
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * ours / ((corpus[b] + 1) * theirs))) for b in range(100)]
    rows = []
    for i, text in TEXTS:
        words, found = features(text)
        weight = sum(gain[b] for b in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    fit = sorted((-r[4], r[0] is None, r[0] or 0) for r in rows if r[1] >= 5)
    ranks = {r: n + 1 for n, r in reversed(list(enumerate(fit[: len(fit) // 2])))}

    scores = importance.weighed(odd, target, buckets=100)
    got = importance.ranked(scores, percent=50, least_words=5).drop(ROW).collect()
    assert Counter(tuple(r)[:5] for r in got) == Counter(rows)
    drawn = sorted(r["rank"] for r in got if r["rank"])
    assert drawn == list(range(1, len(fit) // 2 + 1))
    for r in got:
        if r["rank"]:
            assert ranks[-r.score, r.doc_id is None, r.doc_id or 0] <= r["rank"]

    kept = importance.resampled(odd, target)
    assert kept.schema == odd.schema and 0 < kept.count() < len(TEXTS)
    assert importance.ranked(importance.weighed(none, target)).count() == 0
    assert importance.weighed(odd, target.limit(0)).count() == len(TEXTS)


def counted(text):
    text = text or ""
    words, seen, hit = re.findall(r"[^\x20\x09-\x0D]+", text), set(), set()
    repeated = 0
    for line in text.split("\n"):
        if line.strip(" \t\r\v\f"):
            repeated += line in seen
            seen.add(line)
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    for i in range(len(words) - 4):
        if runs[tuple(words[i : i + 5])] > 1:
            hit.update(range(i, i + 5))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(hit)


def test_rule_statistics_and_fixed_rules(odd, none, store):
    """Without labels only the fixed rules count."""
    labels = store("labels", [(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    got = rule_outliers.judged(odd, labels).collect()
    want = Counter((i, *counted(text)) for i, text in TEXTS)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == want
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept != r.base_failed and r.anomaly is None
    assert rule_outliers.judged(none, labels).count() == 0
    kept = rule_outliers.usual_documents(odd, labels)
    assert kept.schema == odd.schema and kept.count() == sum(r.kept for r in got)


def test_unlabelled_junk_is_told_from_prose(store):
    """Texts made up for this test: plain words, and a tenth with signs in them, few or many. Half have labels."""
    draw = np.random.default_rng(5)
    letters, signs = list("abcdefghijklmnopqrst"), list("##%%&&|||0123456789")
    rows = []
    for i in range(1200):
        share = draw.uniform(0.1, 0.9) if i % 10 == 0 else 0
        words = ["".join(draw.choice(signs if draw.random() < share else letters, draw.integers(3, 8))) for _ in range(100)]
        rows.append((i, " ".join(words), int(share == 0)))
    docs = store("documents", [r[:2] for r in rows], "doc_id long, text string")
    labels = store("labels", [(i, good) for i, _, good in rows if i < 600], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in rule_outliers.judged(docs, labels).collect()}
    unseen = [(got[i], good) for i, _, good in rows if i >= 600]
    assert sum(kept for kept, good in unseen if good) >= 0.98 * sum(good for _, good in unseen)
    assert sum(not kept for kept, good in unseen if not good) >= 0.9 * sum(not good for _, good in unseen)


def test_documents_without_a_label_count_in_the_forest(store):
    """Texts made up for this test: signs are rare among labelled documents, but not among all of them."""

    def text(i, word):
        return " ".join(f"{word * (1 + (i + n) % 3)}{n}" for n in range(30 + i % 7))

    labelled = [(i, text(i, "#%&" if i % 20 == 0 else "plain")) for i in range(200)]
    others = [(i, text(i, "#%&")) for i in range(200, 1000)]
    labels = store("labels", [(i, int(i % 20 > 0)) for i, _ in labelled], "doc_id long, quality int")
    mean = []
    for rows in (labelled, labelled + others):
        docs = store("documents", rows, "doc_id long, text string")
        odd_ones = [r.anomaly for r in rule_outliers.judged(docs, labels).collect() if r.doc_id < 200 and r.doc_id % 20 == 0]
        mean.append(sum(odd_ones) / len(odd_ones))
    assert mean[1] < mean[0] - 0.05


VECTORS = "vec_id long, embedding array<float>, label int, id long, vector string"


@pytest.mark.parametrize("at_once", [1 << 22, 40])
def test_hard_negatives_equal_a_full_comparison(store, monkeypatch, at_once):
    """Also with anchors in several blocks, ties, vectors of other lengths and rows that take no part."""
    monkeypatch.setattr("vaultline.llm.hard_negatives.ANCHOR_COMPONENTS", at_once)
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.integers(-3, 4, 10) / 8], int(draw.integers(0, 3)), 1, "x") for i in range(300)]
    rows[7:9] = [(7, rows[6][1][:4], 1, 1, "x"), (8, [], 2, 1, "x")]
    odd = [(None, [1.0], 1), (900, None, 1), (910, [1.0], None), (920, [1.0, None], 1), (930, [math.inf], 1), (940, [math.nan], 0)]
    vectors = store("embeddings", rows + [(*r, 1, "x") for r in odd], VECTORS)

    whole = {i: np.floor(256 * np.array([*v, *[0.0] * (10 - len(v))])) for i, v, *_ in rows}
    label = {r[0]: r[2] for r in rows}
    want = set()
    for a in range(0, 300, 10):
        score = {i: int(v @ whole[a]) for i, v in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:5]:
            near = [i for i in order if label[i] != label[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            want |= {(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(near[:5])}
    got = hard_negatives(vectors, vectors.where("vec_id % 10 = 0")).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert hard_negatives(vectors.limit(0), vectors).count() == hard_negatives(vectors, vectors.limit(0)).count() == 0

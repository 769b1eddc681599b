"""Dedup operators against brute force over the same small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.conftest import TEXTS
from vaultline.llm import exact_dedup, line_runs, simhash, suffix_dedup, unit_dedup
from vaultline.llm.components import components
from vaultline.llm.suffix_array import suffix_array


def rank(place):
    """Documents in order of id, those without one last."""
    n, (i, _) = place
    return (i is None, i or 0, n)


def outcome(rows, *names):
    return Counter(tuple(r[n] for n in names) for r in rows)


@pytest.mark.parametrize("digest", [F.xxhash64, lambda chunk: F.length(chunk).cast("long") % 2])
def test_exact_dedup_keeps_the_largest_id(odd, digest):
    """Also with a digest under which different chunks clash."""
    rows = exact_dedup.duplicates(odd, digest=digest).collect()
    groups = {}
    for i, t in TEXTS:
        groups.setdefault(t or "", []).append(i)
    want = [(i, max((x for x in groups[t or ""] if x), default=None), len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in TEXTS]
    assert outcome(rows, "doc_id", "keep_id", "group_size", "text_sha256") == Counter(want)
    assert sum(r.kept for r in rows) == len(groups)
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)


def test_exact_dedup_leaves_columns_alone(odd, none):
    kept = exact_dedup.deduplicated(odd)
    assert kept.schema == odd.schema
    assert Counter(r.text or "" for r in kept.collect()) == Counter({t or "" for _, t in TEXTS})
    assert exact_dedup.deduplicated(none).count() == exact_dedup.duplicates(none).count() == 0


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowded", [2048, 1])
def test_simhash_links_all_close_fingerprints(spark, store, crowded):
    """Also when every bucket counts as crowded."""
    base = " ".join(f"w{i}" for i in range(400))
    texts = [*TEXTS, *((100 + i, base.replace(f"w{7 * i} ", "other ", 1)) for i in range(30))]
    docs = store("documents", texts, "doc_id long, text string")
    rows = simhash.near_duplicates(docs, crowded=crowded).collect()
    prints = [brute_fingerprint(t) for _, t in texts]
    root = list(range(len(texts)))
    for _ in texts:  # spread the least place over close pairs until it reaches all
        root = [min(root[k] for k, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    least = {}
    for place in sorted(enumerate(texts), key=rank):
        least.setdefault(root[place[0]], place[1][0])
    want = Counter((i, f"{p:016x}", least[r]) for (i, _), p, r in zip(texts, prints, root, strict=True))
    assert outcome(rows, "doc_id", "fingerprint", "component_id") == want
    assert sum(r.kept for r in rows) == len(set(root)) < len(set(prints))


def test_simhash_of_nothing(none):
    assert simhash.near_duplicates(none).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_suffix_array_equals_sorting():
    random = np.random.default_rng(3)
    for _ in range(300):
        some = random.integers(0, random.integers(1, 5), random.integers(0, 30))
        assert suffix_array(some).tolist() == sorted(range(len(some)), key=lambda i, s=some: tuple(s[i:]))


@pytest.mark.parametrize("crowded", [suffix_dedup.CROWDED_BYTES, 0])
def test_repeated_strings_go_everywhere(odd, none, crowded):
    """Also when every group counts as crowded."""
    length = 400
    texts = [(t or "").encode() for _, t in TEXTS]
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    want = Counter()
    for (i, _), t in zip(TEXTS, texts, strict=True):
        gone = np.zeros(len(t), bool)
        for at in range(len(t) - length + 1):
            if times[t[at : at + length]] > 1:
                gone[at : at + length] = True
        want[i, len(t), bytes(b for b, g in zip(t, gone, strict=True) if not g)] += 1
    rows = suffix_dedup.without_repeats(odd, crowded_bytes=crowded).collect()
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in rows) == want
    assert suffix_dedup.without_repeats(none).count() == 0


def normal(line):
    return " ".join(line.lower().split())


@pytest.mark.parametrize("least", [0, 20])
def test_later_lines_go(odd, none, least):
    seen, want = set(), Counter()
    for _, (i, text) in sorted(enumerate(TEXTS), key=rank):
        kept = []
        for line in (text or "").split("\n"):
            known = normal(line) in seen
            if normal(line) and len(normal(line)) >= least:
                seen.add(normal(line))
            if not known:
                kept.append(line)
        want[i, "\n".join(kept)] += 1
    rows = unit_dedup.deduplicated(odd, least_chars=least).collect()
    assert Counter((r.doc_id, r.text or "") for r in rows) == want
    assert {r.doc_id: r.removed for r in rows}[9] == [(4, 4 + len(TEXTS[10][1].split("\n")[1]))]
    assert unit_dedup.deduplicated(none).count() == 0


def test_later_short_lines_go(store):
    docs = store("documents", [(1, "Home\n\n\u4e00\u4e8c\u4e09\na"), (2, "home\n\n\u4e00\u4e8c\u4e09\nRead more\nb"), (3, "read  more")], "doc_id long, text string")
    left = {r.doc_id: (r.text, r.n_units, r.n_removed) for r in unit_dedup.deduplicated(docs, least_chars=0).collect()}
    assert left == {1: ("Home\n\n\u4e00\u4e8c\u4e09\na", 3, 0), 2: ("\nRead more\nb", 4, 2), 3: ("", 1, 1)}


def test_later_runs_of_lines_go(odd, none):
    seen, want = set(), Counter()
    for _, (i, text) in sorted(enumerate(TEXTS), key=rank):
        lines, gone = (text or "").split("\n"), set()
        full = [n for n, line in enumerate(lines) if normal(line)]
        for some in (full[k : k + n] for k in range(len(full)) for n in (1, 2, 3) if k + n <= len(full)):
            run = tuple(normal(lines[n]) for n in some)
            if len(run) == 3 or sum(max(len(line) + 1, 6 * len(line.split())) for line in run) >= 300:
                gone |= set(some) if run in seen else set()
                seen.add(run)
        want[i, "\n".join(line for n, line in enumerate(lines) if n not in gone)] += 1
    assert Counter((r.doc_id, r.text or "") for r in line_runs.deduplicated(odd).collect()) == want
    assert line_runs.deduplicated(none).count() == 0


def test_few_long_lines_are_a_run(store):
    long, half, more = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 60), ("b", 30), ("c", 30)))
    signs = "".join(map(chr, range(0x4E00, 0x4E00 + 400)))
    texts = [f"{long}\n{half}\n{more}\n{signs}", long, f"x\n{half}\n{more}\ny", f"x\n{half}\ny", f"{signs}\nz", f"{long}\n{half}"]
    docs = store("documents", list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_runs.deduplicated(docs).collect()}
    assert left == {0: texts[0], 1: "", 2: "x\ny", 3: texts[3], 4: "z", 5: ""}

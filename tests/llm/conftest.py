"""Small tables with odd rows: nulls, repeated rows and ids, empty and long texts, and names that operators use too."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from vaultline.workspace import checkpoint_root

ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id long, text string, lang string, source string, id long, __row long, kept string"
LONG = "\n".join(f"line {i} of a long text, {i * i} and {i % 7}" for i in range(3000))
SHARED = " ".join(f"shared{i}" for i in range(70))
TEXTS = [
    (1, "One text. It has\nsome lines of words\nand a third line here"),
    (2, "One text. It has\nsome lines of words\nand a third line here"),
    (3, None),
    (4, ""),
    (5, " \n \t"),
    (6, LONG),
    (6, LONG),
    (7, LONG[5:]),
    (None, "One text. It has\nsome lines of words\nand a third line here"),
    (None, "a text without an id"),
    (8, f"before it\n{SHARED}\nafter it, é"),
    (9, f"ÉTÉ\n{SHARED}\nsomething else\n\U0001f600"),
    (10, "a" * 2000),
    (11, "word"),
    (12, "same same same same\nsame same same same\nsame same same same\nsame same same same"),
]


@pytest.fixture(scope="session")
def store(spark):
    """Writes rows as a table, since operators number the rows of stored tables."""
    root = checkpoint_root(spark)

    def write(name: str, rows: list, schema: str):
        path = f"{root}/tables-{os.urandom(6).hex()}/{name}"
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(path)
        return spark.read.parquet(path)

    return write


@pytest.fixture(scope="session")
def odd(store):
    rows = [(i, t, None if n % 3 else "en", None if n % 4 else "web", -n, 7, "x") for n, (i, t) in enumerate(TEXTS)]
    return store("documents", rows, SCHEMA)


@pytest.fixture(scope="session")
def none(store):
    return store("documents", [], SCHEMA)

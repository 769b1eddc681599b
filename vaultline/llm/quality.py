"""Quality classification by co-training two views of a page.

One classifier reads the text: frequencies of letter groups and repeated words.
The other reads what is known of the page beside its words: language, source,
length and layout. Starting from labelled documents, each scores the whole corpus
and labels unlabelled documents that it is sure of for the other to learn from,
over a few rounds. Held out labels then calibrate both scores into one
probability for every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm.byte_blocks import flat, words
from vaultline.llm.rows import ROW, as_bytes, numbered, stored, table, without_rows

#: About so many labelled documents to learn from (a rare class adds up to half as many).
LABELLED_ROWS = 10_000
ROUNDS = 3
#: In each round, every document is scored; so many of those that a view is surer of than SURE teach the other.
TAUGHT_ROWS = 1_000
SURE = 0.95
#: They are drawn in so many groups, by a hash of the id, which spreads the draw over tasks.
DRAWS = 100
HELD_OUT = 5
KEEP_FROM = 0.5
TRIGRAMS = 512
SOURCES, LANGUAGES = 32, 8
BLOCK_BYTES = 1 << 20


@dataclass
class Linear:
    """A logistic regression over scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights + self.bias


def fit(x: np.ndarray, y: np.ndarray, decay: float = 1e-3, steps: int = 300) -> Linear:
    """Logistic regression by accelerated gradient steps; both classes weigh the same."""
    model = Linear(x.mean(0), x.std(0) + 1e-6, np.zeros(x.shape[1], np.float32), 0.0)
    z = np.clip((x - model.mean) / model.scale, -8, 8).astype(np.float32)
    z, y = np.hstack([z, np.ones((len(z), 1), np.float32)]), y.astype(np.float32)
    share = np.where(y == 1, 0.5 / max((y == 1).sum(), 1), 0.5 / max((y == 0).sum(), 1)).astype(np.float32)
    probe = np.random.default_rng(0).normal(size=z.shape[1]).astype(np.float32)
    for _ in range(20):  # the largest curvature sets the step
        probe = z.T @ (share * (z @ probe))
        curve = float(np.linalg.norm(probe))
        probe /= curve
    step, w, ahead = 1 / (curve / 4 * 1.2 + decay), np.zeros(z.shape[1], np.float32), np.zeros(z.shape[1], np.float32)
    for i in range(steps):
        slope = z.T @ (share * (sigmoid(z @ ahead) - y)) + decay * ahead
        new = ahead - step * slope
        ahead = new + i / (i + 3) * (new - w)
        w = new
    model.weights, model.bias = w[:-1], float(w[-1])
    return model


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def text_view(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per text: square roots of its hashed letter-group shares, and the share of words that repeat the last one."""
    n = len(at) - 1
    text_of = np.repeat(np.arange(n), np.diff(at))
    wide = data.astype(np.uint32)
    group = (wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(2654435761) >> np.uint32(23)
    inside = text_of[:-2] == text_of[2:]
    counts = np.bincount(text_of[:-2][inside] * TRIGRAMS + group[inside], minlength=n * TRIGRAMS).reshape(n, TRIGRAMS)
    hashes, first = words(data, at)
    word_text = np.repeat(np.arange(n), np.diff(first))
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (word_text[1:] == word_text[:-1]))
    repeats = np.bincount(word_text[again], minlength=n) / np.maximum(np.diff(first), 1)
    return np.hstack([np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)), repeats[:, None]]).astype(np.float32)


def page_view(data: np.ndarray, at: np.ndarray, lang: list, source: list) -> np.ndarray:
    """Per page: language and source, length, and how it is laid out: lines, words, capitals, digits and signs."""
    n, size = len(at) - 1, np.diff(at)
    of = np.bincount(np.repeat(np.arange(n), size) * 256 + data, minlength=n * 256).reshape(n, 256)
    share = lambda chars: of[:, np.frombuffer(chars, np.uint8)].sum(1)
    spaces, lines = share(b" \n\t") + 1, share(b"\n") + 1
    signs = share(bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,"))
    kinds = np.zeros((n, SOURCES + LANGUAGES))
    for i, (a, b) in enumerate(zip(lang, source, strict=True)):
        kinds[i, xxhash.xxh32_intdigest(str(a)) % LANGUAGES] = 1
        kinds[i, LANGUAGES + xxhash.xxh32_intdigest(str(b)) % SOURCES] = 1
    capitals, digits = share(bytes(range(65, 91))), share(b"0123456789")
    layout = [np.log1p(size), np.log(size / lines + 1), np.log(size / spaces + 1), capitals / spaces, digits / spaces, signs / spaces]
    return np.hstack([np.stack(layout, 1), kinds]).astype(np.float32)


def co_train(views: list[np.ndarray], label: np.ndarray, sure_cases: Callable[[list[Linear], int], list]) -> list[Linear]:
    """A classifier for each of two views; each round, what one is sure of becomes labels for the other.

    ``sure_cases`` gives, for both models and a round, each view's new rows and labels.
    """
    views, labels = list(views), [label, label]
    for number in range(ROUNDS + 1):
        models = [fit(x, y) for x, y in zip(views, labels, strict=True)]
        if number < ROUNDS:
            for view, (x, y) in enumerate(sure_cases(models, number)):
                views[view], labels[view] = np.vstack([views[view], x]), np.concatenate([labels[view], y])
    return models


@dataclass
class Classifier:
    """Both views' models, and the calibrated model that combines their scores."""

    views: list[Linear]
    combined: Linear
    base: float

    def scores(self, views: list[np.ndarray]) -> np.ndarray:
        """Per document: the text's and the page's own probability, and the combined one."""
        logits = np.stack([m.logit(v) for m, v in zip(self.views, views, strict=True)], 1)
        return sigmoid(np.column_stack([logits, self.combined.logit(logits) + self.base]))


def sampled(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> tuple[DataFrame, float]:
    """Ids and labels of some labelled documents, chosen by hash, and the share of good labels.

    Of each class, LABELLED_ROWS / 2 documents are in it, or all if there are fewer.
    """
    known = labels.where(F.col(f"`{label_col}`").isNotNull()).groupBy(F.col(f"`{id_col}`").alias("id"))
    known = known.agg(F.min(f"`{label_col}`").cast("int").alias("label"))
    ids = docs.select(F.col(f"`{id_col}`").alias("id")).distinct().join(known, "id")
    n = ids.agg(F.count("*").alias("labelled"), F.count_if(F.col("label") == 1).alias("good")).first()
    pick = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    good, bad = (LABELLED_ROWS / max(min(n.labelled, 2 * of_class), 1) for of_class in (n.good, n.labelled - n.good))
    return ids.where(pick < F.when(F.col("label") == 1, good).otherwise(bad)), n.good / max(n.labelled, 1)


def views_of(text: pa.Array, lang: pa.Array, source: pa.Array):
    """Both views of a batch, in blocks of documents."""
    data, at = flat(text)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1)
        some, edges = data[at[first] : at[last]], at[first : last + 1] - at[first]
        names = [x.slice(first, last - first).to_pylist() for x in (lang, source)]
        yield [text_view(some, edges), page_view(some, edges, *names)]
        first = last


def held_out(label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows to learn from and which to calibrate with: each class is in both, if need be with its only row."""
    classes = [np.flatnonzero(label == c) for c in (0, 1)]
    held = np.concatenate([rows[::HELD_OUT] for rows in classes])
    learn = np.concatenate([rows[np.arange(len(rows)) % HELD_OUT > 0] if len(rows) > 1 else rows for rows in classes])
    return np.sort(learn), np.sort(held)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"):
    """A ``Classifier`` for good documents (label 1), or None if the labelled documents lack a class."""

    @F.arrow_udf("struct<text:binary,page:binary>")
    def features(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
        rows = [[row.astype("<f2").tobytes() for both in views_of(text, lang, source) for row in both[k]] for k in (0, 1)]
        return pa.StructArray.from_arrays([pa.array(r, pa.binary()) for r in rows], ["text", "page"])

    sample, good = sampled(docs, labels, id_col, label_col)
    if not 0 < good < 1:
        return None
    sample = stored(sample, "quality-sample")
    every = docs.select(F.col(f"`{id_col}`").alias("id"), as_bytes(text_col).alias("text"), "lang", "source")
    rows = every.join(F.broadcast(sample), "id").select("id", "label", features("text", "lang", "source").alias("x"))
    found = rows.select("id", "label", "x.*").toPandas().sort_values("id", kind="stable")
    views = [unpacked(found[c]) for c in ("text", "page")]
    label = found["label"].to_numpy(np.float64)
    learn, held = held_out(label)
    labelled = labels.where(F.col(f"`{label_col}`").isNotNull()).select(F.col(f"`{id_col}`").alias("id"))

    def sure_cases(models: list[Linear], number: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Unlabelled documents from the whole corpus that one view is sure of, as rows of the other view."""

        @F.arrow_udf("array<struct<view:int,label:double,x:binary>>")
        def taught(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
            out = []
            for both in views_of(text, lang, source):
                p = [sigmoid(m.logit(v)) for m, v in zip(models, both, strict=True)]
                out += [
                    [{"view": 1 - k, "label": float(p[k][i] > 0.5), "x": both[1 - k][i].astype("<f2").tobytes()}
                     for k in (0, 1) if max(p[k][i], 1 - p[k][i]) >= SURE]
                    for i in range(len(both[0]))
                ]
            return pa.array(out, pa.list_(pa.struct([("view", pa.int32()), ("label", pa.float64()), ("x", pa.binary())])))

        new = every.select("id", F.explode(taught("text", "lang", "source")).alias("t")).select("id", "t.*")
        new = new.withColumn("h", F.xxhash64("id", F.lit(number)))
        drawn = Window.partitionBy("view", "label", F.pmod("h", F.lit(DRAWS))).orderBy("h", "x")
        new = new.withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= TAUGHT_ROWS // 2 // DRAWS)
        new = new.join(labelled, "id", "left_anti").toPandas().sort_values(["view", "label", "h", "x"])
        each = [new[new["view"] == view] for view in (0, 1)]
        return [(unpacked(some["x"], views[view].shape[1]), some["label"].to_numpy(np.float64)) for view, some in enumerate(each)]

    models = co_train([v[learn] for v in views], label[learn], sure_cases)
    logits = np.stack([m.logit(v[held]) for m, v in zip(models, views, strict=True)], 1)
    return Classifier(models, fit(logits, label[held], decay=1e-2), float(np.log(good / (1 - good))))


def unpacked(rows: Iterable[bytes], width: int = 0) -> np.ndarray:
    """Feature rows from half-precision bytes."""
    found = [np.frombuffer(x, "<f2") for x in rows]
    return np.stack(found).astype(np.float32) if found else np.empty((0, width), np.float32)


def scored(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Per row of ``docs``: row number, id, ``text_score``, ``page_score``, ``score`` and ``kept``.

    ``score`` is the calibrated probability that the document is good; those from
    KEEP_FROM on are kept. ``docs`` also has ``lang`` and ``source``; nulls there
    are a value of their own and a null text counts as empty. Labels without an
    id or a value are ignored; if the labelled documents lack a class, scores are
    null and all documents are kept. Repeated rows get equal scores.
    """
    model = train(docs, labels, id_col, text_col, label_col)
    rows = numbered(docs.select(F.col(f"`{id_col}`").alias("id"), as_bytes(text_col).alias("text"), "lang", "source"))
    names = ["text_score", "page_score", "score"]
    if model is None:
        return rows.select(ROW, F.col("id").alias(id_col), *[F.lit(None).cast("double").alias(c) for c in names], F.lit(True).alias("kept"))

    @F.arrow_udf(", ".join(f"{c} double" for c in names))
    def score(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
        found = np.vstack([np.empty((0, 3)), *(model.scores(both) for both in views_of(text, lang, source))])
        return pa.StructArray.from_arrays([pa.array(c) for c in found.T], names)

    out = rows.select(ROW, F.col("id").alias(id_col), score("text", "lang", "source").alias("s"))
    return out.select(ROW, id_col, "s.*", (F.col("s.score") >= KEEP_FROM).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier rejects."""
    return without_rows(docs, scored(docs, labels).where("not kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    return scored(table(spark, folder, "documents"), table(spark, folder, "labels")).drop(ROW)

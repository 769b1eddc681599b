"""Hard negatives by a vertical scan: rows of other labels that score almost as high as an anchor's positives.

Vectors lie in columns, one per dimension. For each anchor the dimensions with
its largest values are read first. After every few, the least and most that the
others can still add show which rows can't reach the wanted range of scores any
more; they leave the candidate bitmap, and only the rest is read on. Anchors go
out in blocks of bounded size, each searched against all rows where these lie.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.workspace import checkpoint_root

#: Components are scaled and floored, so that scores are exact integers.
SCALE = 256
POSITIVES, NEGATIVES = 5, 5
#: Negatives have at least so many percent of the positive's score, and at most all of it.
CLOSE = 80
#: Vector components in one block of anchors (32 MB in a task), and rows compared at once.
ANCHOR_COMPONENTS, ROWS = 1 << 22, 1 << 14
_DIMENSIONS_AT_ONCE = 8
_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


@dataclass
class Columns:
    """Vectors by dimension, sorted by label."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray  # dimensions x rows

    @classmethod
    def of(cls, rows: pa.Table, scale: int, dimensions: int = 0) -> Columns:
        """Rows whose vectors have only finite components; shorter vectors end in zeros."""
        vectors = rows.column("vector").combine_chunks()
        sizes = np.diff(vectors.offsets.to_numpy())
        parts = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
        row = np.repeat(np.arange(len(sizes)), sizes)
        good = np.bincount(row[~np.isfinite(parts)], minlength=len(sizes)) == 0
        values = np.zeros((max(dimensions, sizes.max(initial=0)), len(sizes)))
        values[np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes), row] = np.floor(scale * parts)
        ids, labels = (rows.column(c).to_numpy() for c in ("id", "label"))
        order = np.flatnonzero(good)[np.argsort(labels[good], kind="stable")]
        return cls(ids[order], labels[order], values[:, order])


def in_range(values: np.ndarray, anchor: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows (columns of ``values``) whose inner product with ``anchor`` lies from ``low`` to ``high``, and these products."""
    if not values.shape[1]:
        return np.empty(0, np.int64), np.empty(0)
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor * values.min(1), anchor * values.max(1)
    least, most = (np.append(np.cumsum(f(*ends)[order][::-1])[::-1], 0) for f in (np.minimum, np.maximum))
    rows, score = None, np.zeros(values.shape[1])
    for first in range(0, len(order), _DIMENSIONS_AT_ONCE):
        some = order[first : first + _DIMENSIONS_AT_ONCE]
        score += anchor[some] @ (values[some] if rows is None else values[some[:, None], rows])
        left = min(first + _DIMENSIONS_AT_ONCE, len(order))
        candidates = (score + most[left] >= low) & (score + least[left] <= high)
        if left == len(order) or np.count_nonzero(candidates) < 0.7 * len(score):
            rows = np.flatnonzero(candidates) if rows is None else rows[candidates]
            score = score[candidates]
    return (np.arange(len(score)) if rows is None else rows), score


def best(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores with their ids, smaller ids first among equals."""
    order = np.lexsort((ids, -scores))[:most]
    return ids[order], scores[order]


class Search:
    """The best rows of one task for each (anchor, range of scores), kept up to date block by block."""

    def __init__(self, anchors: Columns, ranges: list[list[tuple[float, float]]], same_label: bool, most: int):
        self.anchors, self.ranges, self.same_label, self.most = anchors, ranges, same_label, most
        self.found = [[(np.empty(0, np.int64), np.empty(0))] * len(r) for r in ranges]

    def read(self, rows: Columns) -> None:
        for a, (anchor, label) in enumerate(zip(self.anchors.ids, self.anchors.labels, strict=True)):
            if not self.ranges[a]:
                continue
            first, last = np.searchsorted(rows.labels, label), np.searchsorted(rows.labels, label, "right")
            for start, end in [(first, last)] if self.same_label else [(0, first), (last, len(rows.ids))]:
                full = [scores[-1] if len(scores) == self.most else -np.inf for _, scores in self.found[a]]
                lows = [max(low, least) for (low, _), least in zip(self.ranges[a], full, strict=True)]
                high = max(high for _, high in self.ranges[a])
                at, scores = in_range(rows.values[:, start:end], self.anchors.values[:, a], min(lows), high)
                ids = rows.ids[start:end][at]
                for i, (low, (_, high)) in enumerate(zip(lows, self.ranges[a], strict=True)):
                    fits = (scores >= low) & (scores <= high) & (ids != anchor)
                    if fits.any():
                        old_ids, old_scores = self.found[a][i]
                        self.found[a][i] = best(np.append(old_ids, ids[fits]), np.append(old_scores, scores[fits]), self.most)


def _searched(rows: DataFrame, scale: int, start: Callable[[], Search], positives: list[list[tuple[int, int]]]) -> DataFrame:
    """What each task finds, as rows of _FOUND; ``positives`` names the positive behind each range of an anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, waiting = start(), []
        dimensions = len(search.anchors.values)

        def read() -> None:
            block = Columns.of(pa.Table.from_batches(waiting), scale, dimensions)
            block.values = block.values[:dimensions]  # an anchor has nothing beyond its own dimensions
            search.read(block)
            waiting.clear()

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= ROWS:
                read()
        if waiting:
            read()
        for a, found in enumerate(search.found):
            for (positive, score), (ids, scores) in zip(positives[a], found, strict=True):
                if len(ids):
                    same = [np.full(len(ids), x, np.int64) for x in (search.anchors.ids[a], positive, score)]
                    columns = [pa.array(c) for c in (*same, ids, scores.astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "positive_id", "positive_score", "id", "score"])

    return rows.mapInArrow(run, _FOUND)


def _first(found: DataFrame, most: int) -> DataFrame:
    """Of what all tasks found, the best for each anchor and positive, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    close: int = CLOSE,
    scale: int = SCALE,
) -> DataFrame:
    """Per anchor and positive, the ``negatives`` best rows of other labels within ``close`` percent of its score.

    A score is the inner product of the scaled and floored vectors; equal scores
    rank by id. Positives are an anchor's ``positives`` best rows of its own label,
    itself aside. Rows with a null id, label or vector, or with a component that is
    null or not finite, take no part; where vectors differ in length, missing
    components count as zero. Anchors that share an id count once, other rows one by
    one. Scores are exact up to 2^53. Anchors without positives, positives without
    negatives and empty tables give no rows.
    """
    columns = [F.col(f"`{c}`").alias(name) for c, name in ((id_col, "id"), (label_col, "label"), (vector_col, "vector"))]
    rows, wanted = (df.select(*columns).dropna() for df in (vectors, anchors))
    wanted = wanted.dropDuplicates(["id"])
    size = wanted.agg(F.sum(F.size("vector"))).first()[0] or 0
    blocks, out = -(-size // ANCHOR_COMPONENTS), f"{checkpoint_root(vectors.sparkSession)}/vaultline/negatives-{uuid.uuid4().hex[:12]}"
    for block in range(max(blocks, 1)):
        mine = wanted.where(F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))) == block)
        some = Columns.of(mine.toArrow(), scale)
        every = [[(-np.inf, np.inf)]] * len(some.ids)
        found = _searched(rows, scale, lambda: Search(some, every, True, positives), [[(0, 0)]] * len(some.ids))
        known = {i: [] for i in some.ids.tolist()}
        for r in _first(found, positives).orderBy("anchor_id", "rank").collect():
            known[r.anchor_id].append((r.id, r.score))
        named = [list(dict.fromkeys(ps)) for ps in known.values()]
        near = [[(np.ceil(close * p / 100), p) for _, p in ps] for ps in named]
        found = _searched(rows, scale, lambda: Search(some, near, False, negatives), named)
        _first(found, negatives).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(out)
    return vectors.sparkSession.read.parquet(out)

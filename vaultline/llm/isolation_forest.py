"""An isolation forest in numpy: rows that random splits separate early are unlike the others."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

TREES = 128
#: Rows each tree is grown on, and how deep it goes.
SAMPLE, DEPTH = 256, 8
_ROWS_AT_ONCE = 1 << 14


def expected_depth(rows: np.ndarray | int) -> np.ndarray:
    """Mean depth at which a random binary tree isolates one of so many rows."""
    n = np.maximum(rows, 2).astype(float) if isinstance(rows, np.ndarray) else float(max(rows, 2))
    depth = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(np.asarray(rows) > 2, depth, np.where(np.asarray(rows) == 2, 1.0, 0.0))


@dataclass
class Forest:
    """Complete binary trees side by side: node ``i`` splits into ``2i + 1`` (below ``cut``) and ``2i + 2``."""

    feature: np.ndarray  # trees x inner nodes
    cut: np.ndarray
    level: np.ndarray  # trees x lowest nodes: splits on the way there
    depth: np.ndarray  # the same, with the splits that the rows that end there would still need
    usual: float

    def anomaly(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1 per row; about 0.5 is ordinary, close to 1 is isolated at once."""
        return np.concatenate([np.empty(0), *(self._scored(x[i : i + _ROWS_AT_ONCE]) for i in range(0, len(x), _ROWS_AT_ONCE))])

    def _ends(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the lowest node that each row ends in."""
        row = np.arange(len(x))
        for feature, cut in zip(self.feature, self.cut, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[row, feature[node]] >= cut[node])
            yield node - len(cut)

    def _scored(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for depth, end in zip(self.depth, self._ends(x), strict=True):
            total += depth[end]
        return 2 ** (-total / len(self.depth) / self.usual)

    def counts(self, x: np.ndarray) -> np.ndarray:
        """How many rows end in each lowest node, trees x lowest nodes."""
        return np.stack([np.bincount(end, minlength=self.level.shape[1]) for end in self._ends(x)])

    def weighed(self, counts: np.ndarray) -> Forest:
        """The same splits, with path lengths for so many rows in each lowest node instead of the drawn ones."""
        usual = max(float(expected_depth(int(counts[0].sum()))), 1.0)
        return replace(self, depth=self.level + expected_depth(counts), usual=usual)


def grow(x: np.ndarray, seed: int = 0) -> Forest:
    """A forest over the rows of ``x``; each tree draws its own sample, features and cuts."""
    draw = np.random.default_rng(seed)
    inner = 2**DEPTH - 1
    feature, cut = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    level_of, depth = np.zeros((TREES, inner + 1)), np.zeros((TREES, inner + 1))
    size = min(SAMPLE, len(x))

    def split(tree: int, node: int, level: int, rows: np.ndarray) -> None:
        low, high = (rows.min(0), rows.max(0)) if len(rows) else (np.zeros(1), np.zeros(1))
        apart = np.flatnonzero(low < high)
        if level == DEPTH or not len(apart):
            first = (node + 1) * 2 ** (DEPTH - level) - 1 - inner  # the leaf's rows go left to the lowest level
            level_of[tree, first] = level
            depth[tree, first] = level + expected_depth(len(rows))
            return
        feature[tree, node] = f = draw.choice(apart)
        cut[tree, node] = c = draw.uniform(low[f], high[f]) or high[f]
        below = rows[:, f] < c
        split(tree, 2 * node + 1, level + 1, rows[below])
        split(tree, 2 * node + 2, level + 1, rows[~below])

    for tree in range(TREES):
        split(tree, 0, 0, x[draw.choice(len(x), size, replace=False)])
    return Forest(feature, cut, level_of, depth, max(float(expected_depth(size)), 1.0))

"""Texts of an Arrow batch as flat numpy arrays, for loops that run over bytes inside numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary array, and where each value starts; the last entry is the end."""
    texts = texts.fill_null(b"").cast(pa.large_binary())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``flat`` for runs of whole values of about ``size`` bytes, so that working arrays stay small."""
    data, at = flat(texts)
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers modulo 2^64 of an odd base, and of its inverse."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Slices:
    """64-bit hashes of slices of ``data``; equal bytes hash alike anywhere."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[:-1], out=self.total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.total[ends] - self.total[starts]) * self.down[starts])

    def every(self, size: int) -> np.ndarray:
        """The hash of each slice of ``size`` bytes, by its start."""
        return mixed((self.total[size:] - self.total[:-size]) * self.down[:-size])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash's entropy over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block in lower case (A-Z only), and where each of its words starts and ends."""
    data = _LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _IN_WORD[data]
    start = inside[:-1].copy()
    start[1:] &= ~inside[:-2]
    edges = at[:-1][at[:-1] < len(data)]
    start[edges] = inside[edges]  # a word ends with its text
    starts = np.flatnonzero(start)
    gaps = np.flatnonzero(~inside)
    ends = gaps[np.searchsorted(gaps, starts)]
    return data, starts, np.minimum(ends, at[np.searchsorted(at, starts, "right")])


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words in order, and how many words precede each text; A-Z count as a-z."""
    data, starts, ends = word_spans(data, at)
    return Slices(data)(starts, ends), np.searchsorted(starts, at)

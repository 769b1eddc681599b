"""Counts that quality rules judge a text by: words, signs, repeated lines and repeated runs of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from vaultline.llm.byte_blocks import Slices, blocks, mixed

#: Words whose run of this length occurs again in the text count as repeated.
RUN = 5
NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters")
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_CHARACTER = np.arange(256) & 0xC0 != 0x80  # the first byte of one


def _spans(inside: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values that don't cross from one text to the next."""
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(inside))]
    start[edges] = inside[edges]
    end[edges - 1] = inside[edges - 1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def _again(keys: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur earlier in their own text, and which occur twice or more in it."""
    keys = mixed(keys + mixed(text_of.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return later, shared


def _in_block(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    n = len(at) - 1
    text_of = np.repeat(np.arange(n), np.diff(at))
    count = lambda where: np.bincount(text_of[where], minlength=n)
    words, hashes = ~_SPACE[data], Slices(data)
    starts, ends = _spans(words, at)
    word_text, word = text_of[starts], hashes(starts, ends)

    line_starts, line_ends = _spans(data != ord("\n"), at)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_text = text_of[line_starts]
    dup = _again(hashes(line_starts, line_ends), line_text)[0]

    run = np.zeros(max(len(word) - RUN + 1, 0), np.uint64)
    for i in range(RUN if len(run) else 0):
        run = mixed(run + word[i : i + len(run)])
    whole = np.flatnonzero(word_text[: len(run)] == word_text[len(word) - len(run) :])
    shared = whole[_again(run[whole], word_text[whole])[1]]
    cover = np.zeros(len(word) + 1, np.int64)
    np.add.at(cover, shared, 1)
    np.add.at(cover, shared + RUN, -1)
    repeated = np.cumsum(cover[:-1]) > 0
    per_text = lambda texts: np.bincount(texts, minlength=n)
    return np.stack([
        per_text(word_text), count(words & _CHARACTER[data]), count(_SYMBOL[data]), per_text(line_text[dup]),
        per_text(word_text[repeated]), count(_LETTER[data] & _CHARACTER[data]),
    ], 1)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row per text with the counts in NAMES; words are what lies between white space, lines count if they have one."""
    return np.vstack([np.empty((0, len(NAMES)), np.int64), *(_in_block(data, at) for data, at in blocks(texts))])

"""CRC-32 of many slices at once, from a table of what each byte adds by its distance from the slice's end.

A CRC is linear over XOR: the checksum of a slice is the XOR of one contribution
per byte and a constant for its length. Slices longer than the table are taken
in blocks, and the state after one block is folded into the first four bytes of
the next.
"""

from __future__ import annotations

import numpy as np

POLYNOMIAL = 0xEDB88320
#: The table covers bytes up to this far from the end.
BLOCK = 256
_BYTES_AT_ONCE = 1 << 20


def _contributions() -> np.ndarray:
    """By distance from the end and byte value: what the byte adds to the checksum."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = one >> 1 ^ np.where(one & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    table = np.empty((BLOCK, 256), np.uint32)
    table[0] = one
    for distance in range(1, BLOCK):
        table[distance] = table[distance - 1] >> 8 ^ one[table[distance - 1] & 255]
    return table


BY_DISTANCE = _contributions()


def _length_constants() -> np.ndarray:
    """What the initial state has become after so many bytes."""
    states = np.empty(BLOCK + 1, np.uint32)
    states[0] = 0xFFFFFFFF
    for n in range(1, BLOCK + 1):
        states[n] = states[n - 1] >> 8 ^ BY_DISTANCE[0][states[n - 1] & 255]
    return states


BY_LENGTH = _length_constants()


def _xor_of_contributions(data: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For slices of at most BLOCK bytes: the XOR of their bytes' contributions."""
    out, total = np.empty(len(ends), np.uint32), np.cumsum(sizes)
    first = 0
    while first < len(ends):
        done = total[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(total, done + _BYTES_AT_ONCE, "right")))
        stops = total[first:last] - done
        distance = np.repeat(stops - 1, sizes[first:last]) - np.arange(stops[-1])
        at = np.repeat(ends[first:last] - 1, sizes[first:last]) - distance
        adds = BY_DISTANCE.ravel()[distance << 8 | data[at]]
        out[first:last] = np.bitwise_xor.reduceat(adds, stops - sizes[first:last])
        first = last
    return out


def crc32s(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each slice of ``data``; slices may overlap and hold at least one byte."""
    sizes = ends - starts
    head, blocks = (sizes - 1) % BLOCK + 1, (sizes - 1) // BLOCK + 1
    first = np.cumsum(blocks) - blocks
    of = np.repeat(np.arange(len(sizes)), blocks)
    after = (np.arange(len(of)) - first[of]) * BLOCK
    found = _xor_of_contributions(data, starts[of] + head[of] + after, np.where(after == 0, head[of], BLOCK))
    state = found[first] ^ BY_LENGTH[head]
    long, n = np.flatnonzero(blocks > 1), 1
    while len(long):
        old = state[long]
        carried = [BY_DISTANCE[BLOCK - 1 - i][old >> np.uint32(8 * i) & 255] for i in range(4)]
        state[long] = found[first[long] + n] ^ np.bitwise_xor.reduce(carried)
        n += 1
        long = long[blocks[long] > n]
    return ~state

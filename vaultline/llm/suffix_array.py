"""Suffix arrays in linear time by grouping suffixes under their Lyndon prefixes.

First, suffixes are grouped by the longest Lyndon word they start with. Groups
begin as the suffixes with equal first symbols and are finished from the
greatest down: every member of a finished group has a nearest smaller suffix
before it, whose own prefix now grows by the group's, so those suffixes move
up into new groups. Then the array fills from the least suffix on: each suffix
settles, in their groups, those that end their Lyndon prefix where it starts.
Nothing is renamed and sorted again.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of an integer sequence in order; a suffix comes before those it is a prefix of."""
    n = len(symbols)
    names, first_group = np.unique(symbols, return_inverse=True)
    group = [*(first_group + 1).tolist(), 0]  # the end is the least suffix, in a group of its own
    members: list[list[int]] = [[n], *([] for _ in names)]
    for i, g in enumerate(group[:-1]):
        members[g].append(i)
    lower = [-1, *range(len(names))]  # the next lower group of each
    higher = [*range(1, len(names) + 1), -1]
    left = list(range(-1, n))  # towards the nearest position whose group isn't finished
    finished = bytearray(n + 2)  # the last one stands for -1 and stays open
    smaller = [-1] * (n + 1)

    current = len(names)
    while current > 0:
        here = members[current] = [i for i in members[current] if group[i] == current]
        for i in here:
            finished[i] = 1
        for i in here:
            j = left[i]
            while finished[j]:
                left[i] = j = left[j]
            smaller[i] = j
        if len(here) == 1:
            j = smaller[here[0]]
            ordered = [(group[j], [j])] if j >= 0 else []
        else:
            grown: dict[tuple[int, int], list[int]] = defaultdict(list)
            for j, times in Counter([smaller[i] for i in here]).items():
                if j >= 0:
                    grown[-times, group[j]].append(j)
            ordered = [(g, grown[times, g]) for times, g in sorted(grown)]
        for g, moved in ordered:
            new, above = len(members), higher[g]
            members.append(moved)
            lower.append(g)
            higher.append(above)
            higher[g] = lower[above] = new
            for j in moved:
                group[j] = new
        current = lower[current]

    place, at, g = [0] * len(members), 0, 0
    while g >= 0:
        place[g] = at
        at += len(members[g]) if g else 1
        g = higher[g]
    order = [-1] * (n + 1)
    order[0] = n
    settled = bytearray(n + 1)
    settled[n] = 1
    for rank in range(n + 1):
        j = order[rank] - 1
        while j >= 0 and not settled[j]:
            settled[j] = 1
            order[place[group[j]]] = j
            place[group[j]] += 1
            j = smaller[j]
    return np.array(order[1:], np.int64)

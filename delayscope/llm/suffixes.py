"""Suffix order of many strings at once, as far as a given length."""

from __future__ import annotations

import numpy as np


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of every suffix of the bytes by its first ``length`` bytes; equal ones share a rank.

    A suffix's rank over h bytes and that of the suffix h bytes on give its
    rank over 2h.  Suffixes that are alone with their rank keep it, so each
    step sorts only those that still have a common prefix with another.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    value = np.zeros(n, dtype=np.uint64)
    for k in range(8):
        value = value << np.uint64(8) | padded[k : k + n]
    rank = np.zeros(n, dtype=np.int64)
    live, reach = np.arange(n), min(8, length)
    if length < 8:
        value >>= np.uint64(8 * (8 - length))
    while True:
        # ``value`` orders the live suffixes, by their rank first; a rank is the place of its first suffix.
        order = np.argsort(value)
        old, value, live = rank[live[order]], value[order], live[order]
        place = np.arange(len(live))
        group = np.ones(len(live), dtype=bool)
        group[1:] = old[1:] != old[:-1]
        part = group.copy()
        part[1:] |= value[1:] != value[:-1]
        rank[live] = old + np.maximum.accumulate(np.where(part, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        live = live[~(part & np.append(part[1:], True))]
        if reach == length or not len(live):
            return rank
        step = min(reach, length - reach)
        further = live + step
        value = np.where(further < n, rank[np.minimum(further, n - 1)] + 1, 0).astype(np.uint64) | rank[live].astype(np.uint64) << np.uint64(32)
        reach += step


def repeated_stretches(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the starts begin ``length`` bytes that another of them begins too."""
    _, at, times = np.unique(suffix_ranks(data, length)[starts], return_inverse=True, return_counts=True)
    return times[at] > 1

"""Hashes of all words of a batch of texts, taken at once.

A running polynomial sum over the bytes gives the hash of any stretch as the
difference of two sums, so no word becomes a Python object.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: What each byte counts as; 0 separates words.  ASCII capitals count as small letters.
_LOWER = np.frombuffer(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256)), dtype=np.uint8)
BLANKS = np.where(np.isin(np.arange(256), [32, 9, 10, 11, 12, 13]), 0, _LOWER).astype(np.uint8)
_LETTER = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])
#: Punctuation separates words as well.
MARKS = np.where(_LETTER, _LOWER, 0).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(64).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones((2, 1), dtype=np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _to_power(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        steps = np.full((2, n), 1, dtype=np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _BACK
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


@dataclass
class Words:
    """Words in order: hash, row of the text, the limits of each row's words, and each word's last byte."""

    hashes: np.ndarray
    rows: np.ndarray
    first: np.ndarray
    endings: np.ndarray | None = None

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of n words in a row, and where each begins; none crosses texts."""
        if len(self.hashes) < n:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        size = len(self.hashes) - n + 1
        total = np.zeros(size, dtype=np.uint64)
        for k in range(n):
            total = (total + self.hashes[k : k + size]) * np.uint64(_BASE)
        inside = np.flatnonzero(self.rows[:size] == self.rows[n - 1 :])
        return _mix(total[inside]), inside


def hashed_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Words of texts (null: none) between the separators of a byte table."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    size = int(offsets[-1] - offsets[0]) if len(texts) else 0
    if not size:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8))
    data = table[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]]
    offsets -= offsets[0]
    edge = np.zeros(size + 1, dtype=bool)
    edge[offsets] = True
    word = data != 0
    starts = word.copy()
    starts[1:] &= ~word[:-1] | edge[1:size]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | edge[1:size]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    power = _to_power(size + 1)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * power[0, :size], out=sums[1:])
    hashes = _mix((sums[ends] - sums[starts]) * power[1, starts])
    return Words(hashes, np.searchsorted(offsets, starts, side="right") - 1, np.searchsorted(starts, offsets), data[ends - 1])

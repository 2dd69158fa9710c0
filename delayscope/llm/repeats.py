"""Where texts repeat: a first look at every stretch of ``length`` bytes.

Each stretch is filed under the smallest hash of the short strings in it.
Equal stretches are filed alike, and neighbouring stretches mostly share their
place, so whole runs of them can be filed together.
"""

from __future__ import annotations

import numpy as np

from delayscope.llm.words import _BASE, _VALUES, _mix, _to_power

SHORT = 32
_PLACE = np.uint64((1 << 22) - 1)


def _least(values: np.ndarray, wide: int) -> np.ndarray:
    """Minimum of every ``wide`` neighbouring values, by minima from both ends of blocks."""
    n = len(values)
    padded = np.full(-(-n // wide) * wide, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, wide)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[: n - wide + 1], ahead[wide - 1 : n])


def runs(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of stretches filed alike: row, start and n (stretches) in the row's text, key, content hash, and whether the run may hold equal stretches itself."""
    size = len(data)
    names = ("row", "start", "n", "key", "content", "again")
    if size < length:
        return {k: np.zeros(0, np.int64) for k in names}
    power = _to_power(size + 1)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * power[0, :size], out=sums[1:])
    hashes = _mix((sums[SHORT:] - sums[:-SHORT]) * power[1, : size - SHORT + 1]) & ~_PLACE
    place = np.arange(len(hashes), dtype=np.uint64) & _PLACE
    wide = length - SHORT + 1
    first, last = _least(hashes | place, wide), _least(hashes | (_PLACE - place), wide)
    key = first & ~_PLACE
    again = (first & _PLACE) != (_PLACE - (last & _PLACE))
    row = np.searchsorted(offsets, np.arange(len(key)), side="right") - 1
    inside = np.arange(len(key)) + length <= offsets[row + 1]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
    # Equal stretches of one run have their smallest hash in different places.
    again[1:] |= ~new[1:] & ((first[1:] ^ first[:-1]) & _PLACE != 0)
    start = np.flatnonzero(new)
    n = np.diff(np.append(start, len(key)))
    more = np.add.reduceat(again, start) > 0
    kept = inside[start]
    start, n, more = start[kept], n[kept], more[kept]
    end = start + n - 1 + length
    content = _mix((sums[end] - sums[start]) * power[1, start] + n.astype(np.uint64) * np.uint64(_BASE))
    return dict(zip(names, (row[start], start - offsets[row[start]], n, key[start].view(np.int64), content.view(np.int64), more)))


def stretch_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each start."""
    power = _to_power(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * power[0, : len(data)], out=sums[1:])
    return _mix((sums[starts + length] - sums[starts]) * power[1, starts])


def intervals(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]

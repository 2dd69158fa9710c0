"""Search a block of vectors dimension by dimension, dropping vectors as soon as they cannot count."""

from __future__ import annotations

import numpy as np

#: Whole numbers up to which floats hold all others exactly.
SINGLE, DOUBLE = 1 << 24, 1 << 53
#: How many times closer the bounds of scores get between two looks at them.
CLOSER = 8


class Columns:
    """Vectors of whole numbers, stored by dimension and sorted by label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, labels))
        self.ids, self.labels = ids[order], labels[order]
        self.columns = np.ascontiguousarray(vectors[order].T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)
        self.largest = max(np.abs(self.low).max(), np.abs(self.high).max())
        self.singles = self.columns.astype(np.float32) if self.largest < SINGLE else None

    def best(self, query: np.ndarray, label: int, same: bool, own_id: int, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the k best vectors whose score lies in each window, ties to the smaller id.

        Only vectors with the same label count, or only those with another one.
        The query's largest dimensions are read first.  What the others can
        still add to a score is bounded by their smallest and largest values in
        the block; vectors whose bounds leave all windows, or stay below k
        others that are certain, are read no further.
        """
        first, last = np.searchsorted(self.labels, [label, label + 1]).tolist()
        largest = len(query) * self.largest * max(1.0, np.abs(query).max())
        if largest >= DOUBLE:
            columns, low, high, query = (np.frompyfunc(int, 1, 1)(x) for x in (self.columns, self.low, self.high, query))
        else:
            columns, low, high = self.singles if largest < SINGLE else self.columns, self.low, self.high
        if same:
            parts = [slice(first, last)]
        else:
            parts = [slice(0, first), slice(last, len(self.ids))]
        ids = np.concatenate([self.ids[part] for part in parts])
        order = np.argsort(-np.abs(query), kind="stable")
        ends = np.stack([query * low, query * high])[:, order]
        # What the dimensions from each place on can still add, at least and at most.
        less, more = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(axis=0), ends.max(axis=0)))
        apart = more - less
        query = query.astype(columns.dtype)
        at, score, read = None, 0, 0
        floors, enough = [least for least, _ in windows], k + same  # the query itself may be among those of its label
        while read < len(order):
            # The next look at the bounds comes once they are much closer.
            to = min(read + 1 + int(np.searchsorted(-apart[read + 1 :], -apart[read] / CLOSER)), len(order))
            some = order[read:to]
            weights, read = query[some], to
            if at is None:
                score = score + np.concatenate([weights @ columns[some, part] for part in parts])
            else:
                score = score + weights @ columns[some[:, None], at]
            for w, (least, most) in enumerate(windows):
                if most - least >= apart[read]:  # else no score is certain to lie in the window
                    certain = score[(score >= floors[w] - less[read]) & (score <= most - more[read])]
                    if len(certain) >= enough:
                        floors[w] = np.partition(certain, len(certain) - enough)[len(certain) - enough] + less[read]
            useful = (score >= min(floors) - more[read]) & (score <= max(most for _, most in windows) - less[read])
            if np.count_nonzero(useful) < 0.8 * len(useful):
                if at is None:
                    at = np.concatenate([np.arange(len(self.ids))[part] for part in parts])
                at, score, ids = at[useful], score[useful], ids[useful]
        found = []
        for least, most in windows:
            own = np.flatnonzero((score >= least) & (score <= most) & (ids != own_id))
            own = own[np.lexsort((ids[own], -score[own]))[:k]]
            found.append((ids[own], score[own]))
        return found

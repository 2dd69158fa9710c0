"""A small gated recurrent network over word numbers, with class-factored output.

The network predicts the class of the next word from its state, and for head
words the word within the class.  It is trained by truncated backpropagation:
texts are read in windows, the state is carried from one to the next, and
errors go back to the start of a window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np

CLASS_WORDS = 32
STATE = 16
WINDOW = 32
STREAMS = 256
EPOCHS = 3
#: Words that are held and dealt to the streams together, about.
PIECE_WORDS = 1 << 19
RATE = 0.02
#: Words whose classes are computed together, so that the numbers stay in the processor's cache.
BLOCK = 512
HELD_BYTES = 30 << 20


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place of x."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _softmax(x: np.ndarray, own: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probability of each column's own row; all rows' probabilities are the second result by the third.

    No value of x is further than ``reach`` from 0.
    """
    if reach > 60:  # too far for exponentials
        x -= x.max(axis=0)
    out = np.take(x, own * x.shape[1] + np.arange(x.shape[1]))
    np.exp(x, out=x)
    total = x.sum(axis=0)
    return out - np.log(total), x, total


def _errors(shares: np.ndarray, total: np.ndarray, own: np.ndarray) -> np.ndarray:
    shares *= 1 / total
    shares.reshape(-1)[own * shares.shape[1] + np.arange(shares.shape[1])] -= 1
    return shares


@dataclass
class GatedNetwork:
    """Numbers below ``n_head`` are words; number ``n_head + k`` stands for all words of tail class k.

    Head word w belongs to class ``w // CLASS_WORDS``; tail classes follow the
    classes of head words.  Word 0 is the end of a text, which also opens one.
    """

    n_head: int
    n_tail: int
    values: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.head_classes = -(-self.n_head // CLASS_WORDS)
        if not self.values:
            rng = np.random.default_rng(5)
            n = self.head_classes + self.n_tail
            shapes = {"inputs": (self.n_head + self.n_tail, 3 * STATE), "carry": (STATE, 3 * STATE), "classes": (STATE, n), "words": (self.head_classes, STATE, CLASS_WORDS)}
            self.values = {k: rng.normal(0, 0.1, s).astype(np.float32) for k, s in shapes.items()}
            self.values |= {"class_bias": np.zeros(n, np.float32), "word_bias": np.zeros((self.head_classes, CLASS_WORDS), np.float32)}
            self.values["word_bias"].reshape(-1)[self.n_head :] = -30  # places without a word

    def classes(self, words: np.ndarray) -> np.ndarray:
        return np.where(words < self.n_head, words // CLASS_WORDS, words - self.n_head + self.head_classes)

    def start_from(self, counts: np.ndarray) -> None:
        """Set the biases to the frequencies of the word numbers."""
        counts = counts + 0.5
        classes = np.bincount(self.classes(np.arange(len(counts))), counts)
        self.values["class_bias"][:] = np.log(classes / classes.sum())
        head = counts[: self.n_head]
        self.values["word_bias"].reshape(-1)[: self.n_head] = np.log(head / classes[np.arange(self.n_head) // CLASS_WORDS])

    def step(self, given: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State after one word for every text, and what the state before gives to the new values; texts are columns.

        ``given`` is what the word gives; the gates and the new values take its place.
        """
        carried = self.values["carry"].T @ state
        gates, new = given[: 2 * STATE], given[2 * STATE :]
        gates += carried[: 2 * STATE]
        _sigmoid(gates)
        new += gates[STATE:] * carried[2 * STATE :]
        np.tanh(new, out=new)
        after = state - new
        after *= gates[:STATE]
        after += new
        return after, carried[2 * STATE :]

    def log_probabilities(self, states: np.ndarray, words: np.ndarray, slopes: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural logarithm of each word number's probability; with ``slopes`` also what the states should change.

        ``states`` has a column for each word.
        """
        v = self.values
        # Words in order: head words first, and those of a class side by side.
        order = np.argsort(words.astype(np.uint16), kind="stable")
        words = words[order]
        # The last row, of ones, takes the biases.
        ordered = np.ones((STATE + 1, len(words)), states.dtype)
        np.take(states, order, axis=1, out=ordered[:STATE], mode="clip")
        own = self.classes(words)
        logs = np.empty(len(words), np.float32)
        back = None if slopes is None else np.empty_like(states)

        weights = np.concatenate([v["classes"], v["class_bias"][None]])
        reach = np.abs(weights).sum(axis=0).max()  # states lie between -1 and 1
        for at in (slice(k, k + BLOCK) for k in range(0, len(words), BLOCK)):
            logs[at], shares, total = _softmax(weights.T @ ordered[:, at], own[at], reach)
            if slopes is not None:
                error = _errors(shares, total, own[at])
                slope = ordered[:, at] @ error.T
                slopes["classes"] += slope[:STATE]
                slopes["class_bias"] += slope[STATE]
                np.matmul(v["classes"], error, out=back[:, at])

        limits = np.searchsorted(own, np.arange(self.head_classes + 1))
        place = words[: limits[-1]] % CLASS_WORDS
        present = [(c, slice(limits[c], limits[c + 1])) for c in np.flatnonzero(np.diff(limits))]
        x = np.empty((CLASS_WORDS, limits[-1]), np.float32)
        weights = np.concatenate([v["words"], v["word_bias"][:, None]], axis=1)
        for c, at in present:
            np.matmul(weights[c].T, ordered[:, at], out=x[:, at])
        if present:
            more, shares, total = _softmax(x, place, np.abs(weights).sum(axis=1).max())
            logs[: limits[-1]] += more
        if slopes is not None and present:
            error = _errors(shares, total, place)
            for c, at in present:
                slope = ordered[:, at] @ error[:, at].T
                slopes["words"][c], slopes["word_bias"][c] = slope[:STATE], slope[STATE]
                back[:, at] += v["words"][c] @ error[:, at]
        out, back_to = np.empty_like(logs), np.empty_like(order)
        out[order], back_to[order] = logs, np.arange(len(order))
        return out, None if back is None else np.take(back, back_to, axis=1)

    def learn(self, pieces: Iterable[np.ndarray], moments: dict[str, np.ndarray], done: float, total: float) -> tuple[int, float]:
        """Read texts once, as pieces of many word numbers that end with 0; returns how many words and steps.

        ``moments`` are the running means of slopes and their squares, which go
        on from earlier readings, ``done`` the steps before, of about ``total``.
        """
        n, before = 0, done
        # Once a block of this size is freed, the C library keeps such memory for the next window instead of returning it each time.
        np.empty(HELD_BYTES, np.uint8)
        for words in _joined(pieces):
            length = max(1, -(-len(words) // STREAMS))
            # Streams that overlap by a word and go round, so that each word is predicted from the one before.
            streams = words[(np.arange(min(STREAMS, len(words)))[:, None] * length + np.arange(-1, length)) % len(words)]
            state = np.zeros((STATE, len(streams)), np.float32)
            for at in range(0, length, WINDOW):
                slopes, state = self._window(streams[:, at : at + WINDOW + 1], state)
                done += 1
                rate = RATE * (1 - 0.9 * min(1, done / total))
                for k, slope in slopes.items():
                    one, two = moments[f"{k} one"], moments[f"{k} two"]
                    one += 0.1 * (slope - one)
                    slope *= slope
                    slope -= two
                    slope *= 0.01
                    two += slope
                    change = np.sqrt(two)
                    change *= (1 - 0.99**done) ** -0.5
                    change += 1e-6
                    np.divide(one, change, out=change)
                    change *= rate / (1 - 0.9**done)
                    self.values[k] -= change
            n += len(words)
        return n, done - before

    def _window(self, words: np.ndarray, state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        # Arrays are (steps, values, streams), or (values, words) where all steps are computed at once.
        given, targets = words[:, :-1].T, words[:, 1:].T.reshape(-1)
        steps, live = len(given), (given != 0).astype(np.float32)
        before, after, carried = (np.empty((steps, *state.shape), np.float32) for _ in range(3))
        made = np.empty((steps, 3 * STATE, len(words)), np.float32)
        for t in range(steps):
            np.multiply(state, live[t], out=before[t])  # a new text begins without a past
            made[t] = self.values["inputs"][given[t]].T
            state, carried[t] = self.step(made[t], before[t])
            after[t] = state
        slopes = {k: np.zeros_like(v) for k, v in self.values.items()}
        _, back = self.log_probabilities(_flat(after), targets, slopes)
        back = np.ascontiguousarray(back.reshape(STATE, steps, -1).swapaxes(0, 1))
        # How a change of the state after a step goes through the gates and the new values, for all steps.
        keep, reset, new = (made[:, k : k + STATE] for k in range(0, 3 * STATE, STATE))
        through, to_new, rest = np.empty((steps, 3, *state.shape), np.float32), new * new, 1 - keep
        np.subtract(1, to_new, out=to_new)
        to_new *= rest
        rest *= keep
        np.multiply(before - new, rest, out=through[:, 0])
        np.multiply(to_new, reset, out=through[:, 2])
        np.subtract(1, reset, out=rest)
        rest *= carried
        np.multiply(through[:, 2], rest, out=through[:, 1])
        later = np.zeros_like(state)
        for t in range(steps - 1, -1, -1):
            slope = back[t]
            slope += later
            through[t] *= slope
            later = self.values["carry"] @ through[t].reshape(3 * STATE, -1)
            later += slope * keep[t]
            later *= live[t]
        back *= to_new
        slopes["carry"] += (before @ through.reshape(steps, 3 * STATE, -1).swapaxes(1, 2)).sum(axis=0)
        through = _flat(through.reshape(steps, 3 * STATE, -1))
        through[2 * STATE :] = _flat(back)
        given = given.reshape(-1)
        for k, row in enumerate(through):
            slopes["inputs"][:, k] = np.bincount(given, row, len(slopes["inputs"]))
        return {k: np.clip(v / len(given), -0.1, 0.1) for k, v in slopes.items()}, state

    def score(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log-probability of each text; text i is ``words[first[i]:first[i + 1]]``."""
        sizes = first[1:] - first[:-1]
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = first[:-1][order], sizes[order]
        out = np.zeros(len(sizes))
        for at, to in _groups(sizes):
            total, state = np.zeros(to - at), np.zeros((STATE, to - at), np.float32)
            before, begin, length = np.zeros(to - at, np.int64), starts[at:to], sizes[at:to]
            for t in range(0, int(length[0]) if len(length) else 0, WINDOW):
                states, targets, rows = [], [], []
                for k in range(t, min(t + WINDOW, int(length[0]))):
                    live = int(np.searchsorted(-length, -k, side="left"))  # longest first, so these are the ones not yet at their end
                    given = np.ascontiguousarray(self.values["inputs"][before[:live]].T)
                    state, before = self.step(given, state[:, :live])[0], words[begin[:live] + k].astype(np.int64)
                    states.append(state)
                    targets.append(before)
                    rows.append(np.arange(live))
                logs, _ = self.log_probabilities(np.concatenate(states, axis=1), np.concatenate(targets))
                total += np.bincount(np.concatenate(rows), logs, to - at)
            out[order[at:to]] = total
        return out


def _flat(x: np.ndarray) -> np.ndarray:
    """(steps, values, streams) as (values, words)."""
    return np.ascontiguousarray(x.swapaxes(0, 1)).reshape(x.shape[1], -1)


def _joined(pieces: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Pieces put together until they are long enough to be read as many streams."""
    held: list[np.ndarray] = []
    size = 0
    for piece in pieces:
        held.append(piece)
        size += len(piece)
        if size >= PIECE_WORDS:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def _groups(sizes: np.ndarray, most: int = 512) -> Iterator[tuple[int, int]]:
    """Runs of texts that are read side by side."""
    for at in range(0, len(sizes), most):
        yield at, min(len(sizes), at + most)

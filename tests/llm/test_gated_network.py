"""The network against a plain word-by-word calculation and against measured slopes."""

from __future__ import annotations

import numpy as np
import pytest

from delayscope.llm.gated_network import CLASS_WORDS, STATE, GatedNetwork

N_HEAD, N_TAIL = 70, 3


@pytest.fixture()
def network() -> GatedNetwork:
    made = GatedNetwork(N_HEAD, N_TAIL)
    rng = np.random.default_rng(1)
    for name, value in made.values.items():
        if name != "word_bias":
            value += rng.normal(0, 0.3, value.shape).astype(np.float32)
    return made


def plain_log_probability(network: GatedNetwork, text: list[int]) -> float:
    v = {k: x.astype(float) for k, x in network.values.items()}
    state, before, total = np.zeros(STATE), 0, 0.0
    for word in text:
        given, carried = v["inputs"][before], state @ v["carry"]
        keep = 1 / (1 + np.exp(-(given + carried)[:STATE]))
        reset = 1 / (1 + np.exp(-(given + carried)[STATE : 2 * STATE]))
        new = np.tanh(given[2 * STATE :] + reset * carried[2 * STATE :])
        state = keep * state + (1 - keep) * new
        head = word < N_HEAD
        own = word // CLASS_WORDS if head else network.head_classes + word - N_HEAD
        x = state @ v["classes"] + v["class_bias"]
        total += x[own] - np.log(np.exp(x).sum())
        if head:
            x = state @ v["words"][own] + v["word_bias"][own]
            total += x[word % CLASS_WORDS] - np.log(np.exp(x).sum())
        before = word
    return total


def test_scores_equal_a_plain_forward_pass(network):
    rng = np.random.default_rng(2)
    # Made-up texts of word numbers: empty ones, one-word ones and some longer than a window; each ends with 0.
    texts = [[*rng.integers(1, N_HEAD + N_TAIL, n), 0] for n in (0, 1, 5, 31, 32, 33, 100, 0, 5)]
    got = network.score(np.concatenate(texts).astype(np.uint16), np.concatenate([[0], np.cumsum([len(t) for t in texts])]))
    assert got == pytest.approx([plain_log_probability(network, t) for t in texts], rel=1e-4)


def test_values_too_large_for_exponentials_still_give_scores(network):
    network.values["class_bias"] += np.float32(200)
    network.values["word_bias"] -= np.float32(200)
    got = network.score(np.array([3, 71, 0], np.uint16), np.array([0, 3]))
    assert got == pytest.approx([plain_log_probability(network, [3, 71, 0])], rel=1e-4)


def test_no_texts_give_no_scores(network):
    assert len(network.score(np.zeros(0, np.uint16), np.zeros(1, np.int64))) == 0


def test_slopes_equal_measured_ones(network):
    network.values = {k: v.astype(np.float64) for k, v in network.values.items()}
    words = np.random.default_rng(3).integers(0, N_HEAD + N_TAIL, (4, 7))
    words[:, 0] = 0  # so that each row is a sequence of whole texts from its second word on

    def loss() -> float:
        total = 0.0
        for row in words:
            cuts = [0, *(i for i in range(1, len(row)) if row[i] == 0), len(row) - 1]
            total -= sum(plain_log_probability(network, list(row[a + 1 : b + 1])) for a, b in zip(cuts, cuts[1:]))
        return total / (words.shape[0] * (words.shape[1] - 1))

    slopes, _ = network._window(words, np.zeros((STATE, len(words)), np.float32))
    for name, value in network.values.items():
        for at in np.argsort(-np.abs(slopes[name]), axis=None)[[0, 1, 4]]:
            flat, step = value.reshape(-1), 1e-5
            held = flat[at]
            flat[at] = held + step
            more = loss()
            flat[at] = held - step
            measured = (more - loss()) / (2 * step)
            flat[at] = held
            assert slopes[name].reshape(-1)[at] == pytest.approx(np.clip(measured, -0.1, 0.1), abs=1e-4), name

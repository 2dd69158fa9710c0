"""Word look-up of the language model against a plain dictionary."""

from __future__ import annotations

import numpy as np
import pytest

from delayscope.llm.language_model import END, HEAD_WORDS, TAIL_CLASSES, _Vocabulary


@pytest.mark.parametrize("n", [0, 1, 2, 3000])
def test_looked_up_words_equal_a_dictionary(n):
    rng = np.random.default_rng(n)
    # Made-up hashes: evenly spread ones, neighbours that share their upper bits, and the largest there is.
    words = np.unique(np.concatenate([[END], rng.integers(2, 1 << 63, n, dtype=np.uint64) * np.uint64(2), np.arange(2, 2 + n, dtype=np.uint64), np.array([2**64 - 1], np.uint64)[:n]]))
    kinds, counts = rng.integers(0, TAIL_CLASSES, len(words)), rng.integers(1, 50, len(words))
    vocabulary = _Vocabulary(words, kinds, counts)
    expected = dict(zip(words.tolist(), counts.tolist()))
    asked = np.concatenate([words, words + np.uint64(1), words - np.uint64(1), rng.integers(0, 1 << 63, 100, dtype=np.uint64)])
    numbers, found = vocabulary.look_up(asked, np.full(len(asked), 5))
    assert found.tolist() == [expected.get(w, 0) for w in asked.tolist()]
    n_head = min(len(words), HEAD_WORDS)
    assert np.all(numbers[found == 0] == n_head + 5)
    assert sorted(numbers[: len(words)][numbers[: len(words)] < n_head]) == list(range(n_head))

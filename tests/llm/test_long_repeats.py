"""Long repeats in texts that repeat themselves, whatever their period.  All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from delayscope.llm.long_repeats import remove_long_repeats


def test_periodic_texts_lose_what_repeats(spark):
    rng = random.Random(1)
    texts = {p: ("".join(rng.choices("abcdefgh ", k=p)) * (1000 // p + 2))[: max(1000, p + 500)] for p in range(1, 801)}
    expected = {}
    seen = Counter(hash(t[i : i + 400]) for t in texts.values() for i in range(len(t) - 399))
    for p, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if seen[hash(text[i : i + 400])] > 1:
                gone[i : i + 400] = b"\1" * 400
        expected[p] = sum(gone)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.n_removed for r in remove_long_repeats(docs).collect()} == expected
    assert expected[369] == 1000

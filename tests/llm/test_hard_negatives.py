"""Hard negatives against all scores, with one block and with several rounds of blocks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from delayscope.llm import hard_negatives
from delayscope.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, block int, score long, slot long"


def plain(rows, scale=256):
    whole = {i: (label, [int(np.floor(scale * x)) for x in v]) for i, v, label in rows}
    out = []
    for a in sorted(i for i in whole if i % 50 == 0):
        scores = {i: sum(x * y for x, y in zip(v, whole[a][1])) for i, (_, v) in whole.items() if i != a}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        near, far = ([i for i in order if (whole[i][0] == whole[a][0]) == same] for same in (True, False))
        for p in near[:5]:
            fit = [i for i in far if 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            out += [(a, p, k + 1, i, scores[p], scores[i]) for k, i in enumerate(fit)]
    return sorted(out)


def mined(spark, rows):
    table = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 50 == 0).collect()))


@pytest.mark.parametrize("block_vectors", [1 << 15, 120])
def test_hard_negatives_match_all_scores(spark, monkeypatch, block_vectors):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", block_vectors)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 5)
    monkeypatch.setattr(hard_negatives, "ROUND_GROWTH", 2)
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(0.1, 0.2, 12).tolist(), int(rng.integers(4))) for i in range(400)]
    rows += [(400 + i, rows[i % 3][1], i % 4) for i in range(60)]  # ties
    odd = [(600, None, 1), (601, [None] * 12, 1), (602, [float("nan")] * 12, 1), (650, [float("inf")] * 12, 1), (604, [], 1), (700, rows[0][1], None), rows[0]]
    assert mined(spark, rows + odd) == plain(rows)
    assert mined(spark, odd[:6]) == []


def test_large_components_keep_exact_scores(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(0.5, 0.5, 4) * 2e6).tolist(), i % 2) for i in range(120)]
    assert mined(spark, rows) == plain(rows)

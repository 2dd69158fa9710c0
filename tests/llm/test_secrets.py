"""Secrets: patterns against a plain search, and who holds what.  All credentials are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from delayscope.llm import joins
from delayscope.llm.secrets import find_secrets

SCHEMA = "doc_id long, text string, source string, row long, value long, secrets string, kind string"
ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, "s", "k") for r in rows], SCHEMA).repartition(3)


def plain(text: str) -> list[tuple]:
    found = [(m.start(), m.end(), "assign") for m in re.finditer(ASSIGN, text, re.IGNORECASE | re.ASCII) if len(m[2]) >= 12]
    found += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return found + [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]


def test_patterns_match_a_plain_search(spark):
    rng = random.Random(5)
    parts = ["password", "API_KEY", "apikey", "toKen", "ſecret", "secret", '"', "'", " ", "  ", ":", "=", "AKIA", "ABCDEFGH12", "0123abcdef", "fedcba98", "xyz", "é", "\n", "."]
    texts = [None, "", " ", "password=" + "a1" * 4000] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400)]
    rows = [(i, t, f"s{i % 7}") for i, t in enumerate(texts)] + [(5, texts[5], "s5")]
    got = {r.doc_id: sorted((s.start, s.end, s.kind) for s in r.secrets if s.kind != "random") for r in find_secrets(table(spark, rows)).collect()}
    assert got == {i: sorted(plain(t or "")) for i, t in enumerate(texts)}
    assert find_secrets(table(spark, rows)).count() == len(rows)
    assert find_secrets(table(spark, rows[:1]).limit(0)).collect() == []


def test_copied_examples_are_told_from_live_secrets(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 4)
    example, live, copied, own = "AKIA" + "EXAMPLE1" * 2, "AKIA" + "Q7W2E9R4" * 2, "Zk3" + "vQ9xLm2Tp8" * 2, "Hj5" + "cW7yBn4Rs1" * 2
    rows = [(i, f"key {example} and {copied}", f"owner{i % 9}") for i in range(1500)]
    rows += [(9000 + i, f"é {live} {own}", "one") for i in range(30)] + [(9999, live, "two")]
    found = {r.doc_id: {s.kind: s for s in r.secrets} for r in find_secrets(table(spark, rows)).where((F.col("doc_id") == 7) | (F.col("doc_id") >= 9000)).collect()}
    assert set(found[7]) == {"access"} and (found[7]["access"].owners, found[7]["access"].repositories, found[7]["access"].live) == (9, 1500, False)
    assert found[9000]["random"].live and found[9000]["random"].owners == 1 and found[9000]["random"].start == 23
    assert (found[9999]["access"].owners, found[9999]["access"].repositories, found[9999]["access"].live) == (2, 31, False)

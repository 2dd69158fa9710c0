"""The pipeline's stages, one by one and in a row, on documents with odd rows and clashing columns.

All texts, insults and benchmark items are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from delayscope.llm.mixing import mix_sources

SYLLABLES = ("la", "mo", "ti", "ru", "sen", "dok", "vi", "par", "nu", "gel")
OWN_NAMES = ("_toxic", "_copy", "_leak", "_id", "_pass", "_runs", "_n", "_size", "doc", "part")
SCHEMA = "doc_id long, text string, source string, n_chars int, " + ", ".join(f"{c} string" for c in OWN_NAMES)


@pytest.fixture(scope="module")
def corpus(spark):
    """A folder of tables, and which documents are planted as what."""
    rng = random.Random(3)

    def prose(n: int) -> str:
        return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n))

    items = [prose(40) for _ in range(5)]
    texts = {i: prose(rng.randint(30, 90)) for i in range(600)}
    toxic = {i for i in texts if i % 6 == 0}
    texts |= {i: f"{texts[i]} zzoaf grimbul {texts[i][:50]}" for i in toxic}
    copies = {1000 + i: texts[i] for i in (1, 2, 3)}
    leaks = {2000 + i: f"{prose(20)} {item} {prose(20)}" for i, item in enumerate(items)}
    texts |= copies | leaks | {3000: None, 3001: "", 3002: " \n "}
    rows = [(i, t, ("a", "b", None)[i % 3], len(t or ""), *OWN_NAMES) for i, t in texts.items()]
    rows += [rows[7], (None, prose(30), "a", 5, *OWN_NAMES)]
    from tests.conftest import fresh_dir

    folder = fresh_dir()
    for name, table, schema in (
        ("documents", rows, SCHEMA),
        ("labels", [(i, 1, int(i in toxic)) for i in range(600)], "doc_id long, quality int, toxic int"),
        ("benchmark", list(enumerate(items)), "item_id long, text string"),
    ):
        spark.createDataFrame(table, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder, toxic, set(copies), set(leaks)


def test_each_stage_does_its_work(spark, corpus):
    folder, toxic, copies, leaks = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    whole = {r.doc_id for r in docs.collect()}
    stages = dict(corpus_pipeline.STAGES)
    gone = {}
    for name in ("toxicity", "near duplicates", "benchmark decontamination"):
        kept = stages[name](spark, docs, folder)
        assert kept.columns == docs.columns
        gone[name] = whole - {r.doc_id for r in kept.collect()}
        assert stages[name](spark, docs.limit(0), folder).collect() == []
    assert len(gone["toxicity"] & toxic) >= 0.95 * len(toxic) and len(gone["toxicity"] - toxic) <= 3
    assert gone["near duplicates"] == copies | {3001, 3002}
    assert gone["benchmark decontamination"] == leaks
    mixed = stages["source mix"](spark, docs, folder)
    assert mixed.columns == docs.columns and stages["source mix"](spark, docs.limit(0), folder).collect() == []
    rows = mixed.collect()
    assert not {3000, 3001, 3002} & {r.doc_id for r in rows} and all(r.n_chars == len(r.text) and r._id == "_id" for r in rows)
    written = stages["token files"](spark, docs, folder).collect()
    assert sorted(str(r.doc_id) for r in written) == sorted(str(r.doc_id) for r in docs.collect())


def test_stages_follow_each_other(spark, corpus):
    folder, toxic, copies, leaks = corpus
    done = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in done}
    assert not kept & (copies | leaks | {3000, 3001, 3002}) and len(kept & toxic) <= 0.05 * len(toxic)
    at = 0
    for r in sorted(done, key=lambda r: r.start):
        assert r.start == at and r.n_tokens > 1
        at += r.n_tokens


def test_places_of_a_mix_are_made_by_many_tasks(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    pieces = mix_sources(docs, block_words=4, shard_blocks=32).pieces
    plan = pieces._jdf.queryExecution().executedPlan().toString()
    n_words = sum(len((r.text or "").split()) for r in docs.dropDuplicates(["doc_id"]).collect())
    assert f"hashpartitioning(shard#" in plan and f", {-(-(-(-int(1.5 * n_words) // 4) // 32) // 16)})" in plan

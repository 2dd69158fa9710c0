"""The conversation trie against one built in memory.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from delayscope.llm import conversation_trie as module
from delayscope.llm import list_ranking
from delayscope.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth long, node long, one long, words string"


def table(spark, conversations):
    rows = [(c, t, role, text, 1, 2, 3, "w") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def plain(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), Counter()
    for c, turns in conversations.items():
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
        ends[turns].append(c)
    children.update(k[:-1] for k in members if k)
    leaves, saved, nodes = Counter(), Counter(), Counter()
    for k, own in members.items():
        for top in (k[:d] for d in range(len(k) + 1)):
            nodes[top] += 1
            leaves[top] += not children[k]
            saved[top] += (len(own) - 1) * len(k[-1][1].split()) if k else 0
    digest = {k: hashlib.sha256(",".join(map(str, sorted(ends[k]))).encode()).hexdigest() for k in members}
    return {(min(m), len(k)): (min(members[k[:-1]]) if k else None, len(m), children[k], leaves[k], saved[k], digest[k], nodes[k]) for k, m in members.items()}


def result(df):
    rows = df.collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("few_links", [1 << 17, 20])
def test_trie_matches_one_in_memory(spark, monkeypatch, few_links):
    monkeypatch.setattr(module, "SIBLING_BITS", 2)
    monkeypatch.setattr(module, "LISTED_IDS", 3)
    monkeypatch.setattr(list_ranking.sums_to_end, "__defaults__", (few_links,))
    rng = random.Random(2)
    said = [("user", "a b"), ("user", None), (None, ""), ("assistant", "c"), ("assistant", " d  e f ")]
    conversations = {c: rng.choices(said, k=rng.randint(1, 6)) for c in range(-3, 150)}
    conversations |= {200 + c: conversations[0] for c in range(40)}  # copies
    conversations[500] = rng.choices(said, k=700)  # spreads over several ranges
    conversations[501] = conversations[500][:650] + said
    assert result(conversation_trie(table(spark, conversations))) == plain(conversations)


def test_conversations_without_turns_belong_to_the_root(spark):
    turns = table(spark, {4: [("user", "x y")]})
    ids = spark.createDataFrame([(4,), (2,), (9,), (9,)], "conv_id long")
    assert result(conversation_trie(turns, ids)) == plain({4: [("user", "x y")], 2: [], 9: []})
    assert result(conversation_trie(turns.limit(0), ids)) == plain({4: [], 2: [], 9: []})
    assert conversation_trie(turns.limit(0)).collect() == []

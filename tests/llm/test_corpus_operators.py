"""Corpus operators against plain versions of what they promise, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from delayscope.llm import long_repeats
from delayscope.llm.chat import CONTROLS, conversation_digests, escape, format_conversations, unescape
from delayscope.llm.chat_template import TemplateError, compile_template, fold_all, parse
from delayscope.llm.components import components
from delayscope.llm.decontaminate import drop_leaks, find_leaks
from delayscope.llm.language_model import score_documents
from delayscope.llm.long_repeats import remove_long_repeats
from delayscope.llm.mixing import WORD, mix_sources, mixed_documents, permute
from delayscope.llm.simhash import near_duplicates
from delayscope.llm.suffixes import repeated_stretches, suffix_ranks
from delayscope.llm.token_files import read_token_files, write_token_files
from delayscope.llm.tokens import count_tokens
from delayscope.llm.topk import top_k_neighbours
from delayscope.llm.toxicity import toxicity, train

# Columns beside the needed ones carry names that operators use themselves.
DOCUMENTS = "doc_id long, text string, source string, start long, size long, score double, row long, key long"
WORDS = [a + b for a in ("la", "mo", "ti", "ru", "sé", "Do") for b in ("n", "rk", "st", "", "va", "xo", "ü.")]


def texts(n: int, seed: int = 1) -> list[str | None]:
    """Made-up texts with copies, near copies, nulls, empty, blank and long ones."""
    rng = random.Random(seed)
    made: list[str | None] = [None, "", " \n\t ", "word", "a  b", "x" * 900, " ".join(rng.choices(WORDS, k=5000))]
    while len(made) < n:
        text = " ".join(rng.choices(WORDS, k=rng.randint(1, 120)))
        made += [text, text, text.replace("n", "m", 1)] if rng.random() < 0.2 else [text]
    return made[:n]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, ("a", "b", "c", None)[i % 4], 1, 2, 0.5, 3, 4) for i, t in enumerate(texts(90))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(path, texts_):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts_], add_special_tokens=False)]


def test_token_counts_match_the_library(docs, rows, empty, tokenizer_file):
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, tokenizer_file).collect()}
    ids = plain_ids(tokenizer_file, [r[1] for r in rows])
    assert got == {r[0]: (len((r[1] or "").encode()), len(i)) for r, i in zip(rows, ids)}
    assert count_tokens(empty, tokenizer_file).collect() == []


def test_pieces_with_odd_blanks_encode_like_whole_texts(tokenizer_file):
    import pyarrow as pa

    from delayscope.llm.tokens import encoder, read_tokenizer

    rng = random.Random(4)
    odd = ["".join(rng.choices([" ", " ", "a", "é", "1", "'s", "\n", "\t", "<|endoftext|>", " ", "."], k=rng.randint(0, 25))) for _ in range(3000)]
    got = encoder(*read_tokenizer(tokenizer_file)).encode(pa.array(odd)).texts()
    assert [g.tolist() for g in got] == plain_ids(tokenizer_file, odd)


def test_token_files_read_back(spark, docs, rows, empty, tokenizer_file, scratch):
    write_token_files(docs, f"{scratch}/tokens", tokenizer_file)
    got = sorted(read_token_files(spark, f"{scratch}/tokens").collect())
    at = 0
    for row, r, ids in zip(got, rows, plain_ids(tokenizer_file, [r[1] for r in rows])):
        assert (row.doc_id, row.start, row.ids) == (r[0], at, [*ids, 0])
        at += len(ids) + 1
    some = read_token_files(spark, f"{scratch}/tokens", [7, 3]).collect()
    assert sorted(some) == [got[3], got[7]]
    write_token_files(empty, f"{scratch}/none", tokenizer_file)
    assert read_token_files(spark, f"{scratch}/none").collect() == []


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(docs).collect()}
    prints = np.array([got[r[0]][0] for r in rows], dtype=np.uint64)
    parent = list(range(len(rows)))
    for i in range(len(rows)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 2).tolist():
            a, b = sorted((parent[i], parent[j]))
            parent = [a if p == b else p for p in parent]
    assert [got[r[0]][1] for r in rows] == parent
    assert got[0][0] == got[1][0] == 0
    assert near_duplicates(empty).collect() == []


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 100), (7, 7), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_edited_benchmark_items_are_found(spark, docs, empty):
    rng = random.Random(3)
    words = [a + b for a in WORDS[:30] if "." not in a for b in ("q", "zed", "ok")]
    items = [(i, " ".join(rng.choices(words, k=30))) for i in range(8)] + [(98, None), (99, "la")]
    held = []
    for i, item in items[:8]:
        copy = item.split()
        copy[12] = "changed"
        held.append((1000 + i, "Before this. " * 200 + " ".join(copy).upper() + " and after"))
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(held + held[:1], "doc_id long, text string"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_leaks(table, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1000 + i, i) for i in range(8)]
    assert all(r.first_word == 400 and r.n_words == 30 for r in found)
    assert drop_leaks(table, benchmark).count() == docs.count()
    assert find_leaks(empty, benchmark).collect() == [] == find_leaks(table, benchmark.limit(0)).collect()


def test_exact_copies_do_not_hide_edited_ones(spark):
    rng = random.Random(6)
    words = [a + b + c for a in WORDS[:20] if "." not in a for b in ("q", "zed", "ok") for c in ("", "ul", "ip")]
    items = [(i, " ".join(rng.choices(words, k=40))) for i in range(6)]
    edited = [(100 + i, " ".join("changed" if k % 5 == 4 else w for k, w in enumerate(item.split()))) for i, item in items]
    table = spark.createDataFrame(items + edited, "doc_id long, text string")
    found = find_leaks(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted([(i, i) for i in range(6)] + [(100 + i, i) for i in range(6)])


def test_mix_reaches_its_targets(docs, rows, empty):
    mix = mix_sources(docs, block_words=16, shard_blocks=64)
    taken = mix.words_taken().collect()
    sizes = {r[0]: len(re.findall(WORD, r[1] or "")) for r in rows}
    assert {r.doc_id: r.size for r in taken} == sizes and all(r.taken <= 2 * r.size for r in taken)
    source = {r[0]: r[2] for r in rows}
    got, target = Counter(), {}
    for r in taken:
        got[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(got[s] - t) < 0.05 * t + 64 for s, t in target.items())
    again = mix_sources(docs.repartition(7), block_words=16, shard_blocks=64).words_taken()
    assert sorted(again.collect()) == sorted(taken)
    written = Counter()
    for r in mixed_documents(docs, mix).collect():
        written[r.doc_id] += len(re.findall(WORD, r.text))
    assert written == Counter({r.doc_id: r.taken for r in taken if r.taken})
    assert mix_sources(empty).words_taken().collect() == []


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000])
def test_permutation_is_one_to_one(n):
    assert sorted(permute(np.arange(n), n, 9).tolist()) == list(range(n))


def test_toxicity_is_learned_outside_the_driver(spark, monkeypatch):
    def refuse(*_):
        raise MemoryError

    monkeypatch.setattr("delayscope.llm.toxicity.fit", refuse)  # holds in this process, not in those of tasks
    table = spark.createDataFrame([(i, "good word" if i % 2 else "bad word", 1 - i % 2) for i in range(100)], "doc_id long, text string, toxic int")
    for rows in (table, table.limit(0)):
        model = train(rows, rows.select("doc_id", "toxic"), F.lit(True))
        scores = {r.doc_id % 2: r.score for r in toxicity(table, model).collect()}
        assert scores[0] > scores[1] if rows is table else scores[0] == scores[1]


def test_toxicity_on_held_out_documents(spark, empty):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        words = rng.choices(WORDS, k=60)
        if toxic := i % 5 == 0:
            words[rng.randrange(60)] = rng.choice(["zzoaf", "grimbul"])  # made-up insults
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows + [(9000, None, None), (9001, "", None)], "doc_id long, text string, toxic int")
    model = train(table, table.select("doc_id", "toxic"), F.col("doc_id") % 3 != 1)
    scores = {r.doc_id: r.score for r in toxicity(table, model).collect()}
    right = [(scores[i] >= 0.7) == bool(t) for i, _, t in rows if i % 3 == 1]
    assert sum(right) >= 0.98 * len(right)
    assert 0 <= scores[9000] == scores[9001] < 0.7
    assert toxicity(empty, model).collect() == []


def test_word_scores_and_probabilities(docs, rows, empty):
    got = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") % 5 != 1).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {r[0]: [*re.findall(WORD, (r[1] or "").translate(lower)), "\0"] for r in rows}
    counts = Counter(t for i, own in tokens.items() if i % 5 != 1 for t in own)
    total = counts.total()
    for i, own in tokens.items():
        base = sum(np.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert score_documents(empty, F.lit(True)).collect() == []


def test_network_learns_word_order_from_all_documents(spark):
    rng = random.Random(12)
    table = spark.range(3200).select(F.col("id").alias("doc_id"), F.row_number().over(Window.orderBy(F.pmod(F.xxhash64("id"), F.lit(1 << 40)))).alias("place"))
    names = [f"w{k}" for k in range(12)]
    rows = []
    for r in table.collect():
        # Those with the smallest hashes hold no order, the others go through the names in turn.
        at = rng.randrange(12)
        rows.append((r.doc_id, " ".join(rng.choices(names, k=40) if r.place <= 1600 else (names[(at + k) % 12] for k in range(40)))))
    rows.append((9000, " ".join(names * 4)))
    score = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 9000).where("doc_id = 9000").first()
    assert score.score > 0.7 * score.base_score


def test_long_repeats_match_counted_strings(spark, docs, rows, empty):
    check_long_repeats(docs, rows, 60)
    assert remove_long_repeats(empty, 60).collect() == []


def test_texts_with_a_common_line_are_not_sorted_in_one_task(spark, monkeypatch):
    rng = random.Random(9)
    line = " ".join(rng.choices(WORDS, k=12))[:45]
    around = [" ".join(rng.choices(WORDS, k=30)) for _ in range(150)]
    rows = [(i, f"{a} {line} {around[i // 2 if i % 5 == 0 else i]}") for i, a in enumerate(around)]
    rows += [(1000, rows[3][1]), (1001, rows[4][1][20:] + " end")]

    def sort(data, starts, length):
        assert len(data) <= 4000
        return repeated_stretches(data, starts, length)

    monkeypatch.setattr(long_repeats, "SORT_BYTES", 2000)
    monkeypatch.setattr(long_repeats, "repeated_stretches", sort)
    check_long_repeats(spark.createDataFrame(rows, "doc_id long, text string"), rows, 60)


def check_long_repeats(docs, rows, length):
    data = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i : i + length] for t in data.values() for i in range(len(t) - length + 1))
    for r in remove_long_repeats(docs, length).collect():
        text, gone = data[r.doc_id], bytearray(len(data[r.doc_id]))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (r.n_bytes, r.n_removed, bytes(r.kept)) == (len(text), sum(gone), kept)
        assert r.n_spans == len(re.findall(b"\1+", bytes(gone))) and r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_suffix_ranks_follow_sorted_prefixes():
    data = b"banana bandana banana" * 4
    for length in (3, 8, 11, 40):
        prefixes = [data[i : i + length] for i in range(len(data))]
        order = sorted(prefixes)
        assert suffix_ranks(np.frombuffer(data, np.uint8), length).tolist() == [order.index(p) for p in prefixes]


def test_top_k_matches_all_scores(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 6).astype(np.float32)]) for i in range(300)]
    rows += [(400, rows[0][1]), (401, rows[0][1]), (500, None), (501, [None] * 6), (502, [float("nan")] * 6), (503, []), (0, rows[0][1])]
    got = top_k_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, 5).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows[:302]}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert top_k_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).collect() == []


def test_top_k_keeps_large_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(1, 1, 3) * 1e6]) for i in range(101)]
    got = top_k_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, 3).collect()
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows}
    scores = {q: sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:3] for q in (0, 50, 100)}
    assert sorted(map(tuple, got)) == [(q, k + 1, i, -s) for q in scores for k, (s, i) in enumerate(scores[q])]


def test_conversations_read_back(spark):
    # Made-up turns, some with the template's own marks.
    said = [(1, 0, "user", "hi <s>"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, "tool", "<~s>"), (2, 0, None, None), (2, None, "assistant", "last"), (2, 0, "user", "")]
    table = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(format_conversations(table)).collect()}
    first = "".join(f"{r}\n{t}\n" for _, _, r, t in said[:3])
    assert got[1].n_turns == 3 and got[1].turns_sha256 == hashlib.sha256(first.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(said[1][3].encode()).hexdigest()
    assert got[2].turns_sha256 == hashlib.sha256(b"\n\nuser\n\nassistant\nlast\n").hexdigest() and got[2].loss_chars == 4
    assert format_conversations(table.limit(0)).collect() == []


def test_escaping_is_reversible():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices([*CONTROLS, "~", "<", "[", "s>", "/s>", "INST]", "x"], k=8))
        assert unescape(escape(text)) == text and not any(c in escape(text) for c in CONTROLS)


def test_template_language():
    source = "{% if 1 == 1 %}a{{ 'b' + 'c' }}{% else %}x{% endif %}{% for m in ms %}{% if not loop.first %},{% endif %}{% generation %}{{ m.t }}{% endgeneration %}{% endfor %}"
    assert fold_all(parse(source), {})[0] == ("print", ("constant", "abc"))
    assert list(compile_template(source)(ms=[{"t": 1}, {"t": "__class__"}])) == [("abc", False), ("1", True), (",", False), ("__class__", True)]
    assert list(compile_template("{{ m.__class__ }}")(m="x")) == [("", False)]
    for wrong in ("{% if a %}", "{{ a b }}", "{% do x %}", "{{ a | unknown }}", "{{ }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong)

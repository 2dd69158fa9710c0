"""Find training documents that hold copies of benchmark items, edited ones included.

Any three words in a row of an item that the corpus holds are a seed, so that
what other documents hold never decides which copy is looked at.  Documents are
read twice: once to find the items' word triples that occur in any text, once to
cut out the passages around them.  Seeds join passages to items.  Where enough
words of the item are in the passage, a Smith-Waterman alignment gives the score:
matching words count for it, changed, added and left-out words against it.

What is sent to all tasks is a bit map of fixed size; passages that only seem
to hold a seed drop out in the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm.bit_maps import bit_map, marked
from delayscope.llm.joins import without
from delayscope.llm.tokens import balanced
from delayscope.llm.words import MARKS, Words, _mix, hashed_words
from delayscope.session import new_work_path

GRAM = 3
#: Items are aligned whole up to this many words, longer ones in parts of half as many or more.
PART_WORDS = 128
#: Words between the starts of passages.
CELL_WORDS = 128
MATCH, CHANGE, GAP = 2, 1, 1
#: Share of the best possible score at which a passage counts as a copy.
MIN_SCORE = 0.5
SCAN_BYTES = 4 << 20


def _words(texts: pa.Array) -> Words:
    return hashed_words(pc.utf8_lower(texts), MARKS)


def _parts(benchmark: DataFrame) -> DataFrame:
    """item_id, part, words (hashes), grams (hashes by position) of every item."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in balanced(whole, 1, SCAN_BYTES):
                words = _words(batch.column(1))
                ids, parts, held, grams = [], [], [], []
                for row, item in enumerate(batch.column(0).to_pylist()):
                    own = words.hashes[words.first[row] : words.first[row + 1]]
                    n = max(1, 2 * len(own) // PART_WORDS) if len(own) > PART_WORDS else 1
                    for k, part in enumerate(np.array_split(own, n)):
                        if len(part) >= GRAM:
                            ids.append(item)
                            parts.append(k)
                            held.append(part.view(np.int64))
                            grams.append(_grams(part).view(np.int64))
                lists = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(parts, pa.int32()), pa.array(held, lists), pa.array(grams, lists)], names=["item_id", "part", "words", "grams"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").where("item_id IS NOT NULL").mapInArrow(cut, f"item_id {kind}, part int, words array<long>, grams array<long>")


def _grams(words: np.ndarray) -> np.ndarray:
    return Words(words, np.zeros(len(words), np.int64), np.array([0, len(words)])).grams(GRAM)[0]


def _held(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """gram: the marked grams that the corpus holds."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in balanced(whole, 0, SCAN_BYTES):
                grams, _ = _words(batch.column(0)).grams(GRAM)
                found = np.unique(grams[marked(grams, shared.value)])
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["gram"])

    return docs.select("text").mapInArrow(find, "gram long").distinct()


def _passages(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """doc_id, cell, first_word, words, grams of every passage with a marked gram."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in balanced(whole, 1, SCAN_BYTES):
                words = _words(batch.column(1))
                grams, at = words.grams(GRAM)
                hits = marked(grams, shared.value)
                grams, at = grams[hits], at[hits]
                row = words.rows[at]
                cell = (at - words.first[row]) // CELL_WORDS
                new = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(cell) != 0)])) if len(at) else np.zeros(0, np.int64)
                row, cell = row[new], cell[new]
                low = np.maximum(words.first[row] + cell * CELL_WORDS - PART_WORDS, words.first[row])
                high = np.minimum(words.first[row] + (cell + 1) * CELL_WORDS + PART_WORDS, words.first[row + 1])
                lists = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row)),
                        pa.array(cell),
                        pa.array(low - words.first[row]),
                        pa.array([words.hashes[a:b].view(np.int64) for a, b in zip(low, high)], lists),
                        pa.array([np.unique(x).view(np.int64) for x in np.split(grams, new[1:])] if len(new) else [], lists),
                    ],
                    names=["doc_id", "cell", "first_word", "words", "grams"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, cell long, first_word long, words array<long>, grams array<long>")


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smith-Waterman over word hashes, for many pairs at once: best score, first and end word of the passage."""
    wide, high = max(map(len, passages)), max(map(len, items))
    # Passages and items are filled up with values that never match.
    across, down = np.full((len(passages), wide), 1, dtype=np.int64), np.full((high, len(items)), 2, dtype=np.int64)
    for i, (p, q) in enumerate(zip(passages, items)):
        across[i, : len(p)], down[: len(q), i] = p, q
    # A cell holds its score and, in the low bits, the word at which its alignment begins.
    one = 1 << 20
    fresh = np.arange(wide + 1, dtype=np.int64)
    along = fresh * (GAP * one)
    cells = np.repeat(fresh[None], len(passages), axis=0)
    best, end = np.zeros(len(passages), dtype=np.int64), np.zeros(len(passages), dtype=np.int64)
    for words in down:
        step = np.where(across == words[:, None], MATCH * one, -CHANGE * one)
        new = np.maximum(cells - GAP * one, fresh)
        np.maximum(new[:, 1:], cells[:, :-1] + step, out=new[:, 1:])
        cells = np.maximum.accumulate(new + along, axis=1) - along
        top = cells.argmax(axis=1)
        value = cells[np.arange(len(cells)), top]
        better = value >> 20 > best >> 20
        best[better], end[better] = value[better], top[better]
    return best >> 20, best & (one - 1), end


def _words_met(passages: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """How many words of each item its passage holds anywhere, at least as many as an alignment can match."""
    sizes = [np.repeat(np.arange(len(x), dtype=np.int64), [len(w) for w in x]) for x in (passages, items)]
    own, asked = (np.concatenate(x) ^ _mix(of.view(np.uint64)).view(np.int64) for x, of in zip((passages, items), sizes))
    return np.bincount(sizes[1], np.isin(asked, own), len(items))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """doc_id, item_id, score, first_word, n_words: the documents that hold a copy of an item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  The score is
    the share of the best possible alignment score, and the words are the copy's
    place in the document (letters and digits make words, case does not count).
    Each document and item are named once, with their best passage.  Null and
    short texts (under three words) hold nothing and match nothing; rows without
    an id are left out, repeated ones count once, and an empty table on either
    side gives an empty result.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "leaks")
    _parts(benchmark).write.parquet(f"{path}/parts")
    parts = spark.read.parquet(f"{path}/parts")
    grams = parts.select("item_id", "part", F.explode("grams").alias("gram")).distinct()
    grams.join(_held(docs, bit_map(grams.select("gram"))), "gram", "left_semi").write.parquet(f"{path}/seeds")
    seeds = spark.read.parquet(f"{path}/seeds")
    _passages(docs.where("doc_id IS NOT NULL"), bit_map(seeds.select("gram"))).write.parquet(f"{path}/passages")
    passages = spark.read.parquet(f"{path}/passages")

    met = passages.select("doc_id", "cell", F.explode("grams").alias("gram")).join(seeds, "gram").select("doc_id", "cell", "item_id", "part").distinct()
    pairs = met.join(passages.select("doc_id", "cell", "first_word", F.col("words").alias("passage")), ["doc_id", "cell"]).join(parts.select("item_id", "part", "words"), ["item_id", "part"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                one, two = ([np.array(x, dtype=np.int64) for x in batch.column(c).to_pylist()] for c in (3, 4))
                may = np.flatnonzero(_words_met(one, two) >= min_score * np.array([len(x) for x in two]))
                if not len(may):
                    continue
                batch, one, two = batch.take(pa.array(may)), [one[i] for i in may], [two[i] for i in may]
                best, first, end = align(one, two)
                share = best / (MATCH * np.array([len(x) for x in two]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(share), pa.array(first + batch.column(2).to_numpy()), pa.array(end - first)],
                    names=["doc_id", "item_id", "score", "first_word", "n_words"],
                )

    doc, item = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    scored = pairs.select("doc_id", "item_id", "first_word", "passage", "words").mapInArrow(score, f"doc_id {doc}, item_id {item}, score double, first_word long, n_words long")
    best = scored.where(F.col("score") >= min_score).groupBy("doc_id", "item_id").agg(F.max(F.struct("score", -F.col("first_word"), "n_words")).alias("b"))
    return best.select("doc_id", "item_id", "b.score", (-F.col("b.col2")).alias("first_word"), "b.n_words")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents that hold no copy of a benchmark item; rows with a null id stay."""
    return without(docs, find_leaks(docs, benchmark, min_score))

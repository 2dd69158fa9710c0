"""Score texts for toxicity with a factorization machine over hashed terms.

A text's distinct words are its terms.  Each term has a weight and a small
vector; the score adds up the weights and, for every pair of terms, the product
of their vectors.  So a pair (an insult and the mention of a group) can weigh
more than both words alone.  Training shrinks weights and vectors, and terms
that end at zero are dropped, which keeps long texts from collecting noise.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayscope.llm.sampling import bounded_sample
from delayscope.llm.tokens import balanced
from delayscope.llm.words import MARKS, hashed_words
from delayscope.session import new_work_path

#: Labelled documents the model learns from, at most (with small hashes of their ids).
TRAINING_DOCUMENTS = 20_000
#: Terms are numbers below 2 ** HASH_BITS.
HASH_BITS = 32
#: The model knows terms that go with the label, by likelihood ratio; from FULL_TRUST on at full rate.
MIN_ASSOCIATION = 6.0
FULL_TRUST = 25.0
FACTORS = 8
EPOCHS = 40
SCAN_BYTES = 4 << 20


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = hashed_words(pc.utf8_lower(texts), MARKS)
    return (words.hashes >> np.uint64(64 - HASH_BITS)).astype(np.uint32), words.rows


@dataclass
class FactorizationMachine:
    """Bias, the known terms in order, and for each its weight and vector."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of the positive label for each text (null: without terms)."""
        terms, rows = _terms(texts)
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        known = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        pairs = np.unique(rows[known] * max(len(self.terms), 1) + at[known])
        return _probability(self._logits(pairs // max(len(self.terms), 1), pairs % max(len(self.terms), 1), len(texts)))

    def _logits(self, rows: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
        out = self.bias + np.bincount(rows, self.weights[at], n)
        for f in range(self.factors.shape[1]):
            value = self.factors[at, f]
            out += 0.5 * (np.bincount(rows, value, n) ** 2 - np.bincount(rows, value * value, n))
        return out


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))


def _association(positive: np.ndarray, n: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Likelihood ratio of "the term goes with the label" against "it does not", for each term."""
    total, share = len(labels), labels.sum()

    def part(k: np.ndarray, of: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.where(k > 0, k * np.log(np.maximum(k, 1e-9) * total / np.maximum(of * expected, 1e-9)), 0)

    negative, out = n - positive, total - n
    return 2 * (part(positive, n, share) + part(negative, n, total - share) + part(share - positive, out, share) + part(out - share + positive, out, total - share))


def fit(documents: list[np.ndarray], labels: np.ndarray, seed: int = 1, rate: float = 0.3, shrink: float = 1e-5) -> FactorizationMachine:
    """Learn from the distinct terms of each document and its label (0 or 1)."""
    sizes = np.fromiter(map(len, documents), np.int64, len(documents))
    every = np.concatenate(documents) if documents else np.zeros(0, np.uint32)
    terms, n = np.unique(every, return_counts=True)
    labelled, times = np.unique(every[np.repeat(labels > 0, sizes)], return_counts=True)
    positive = np.zeros(len(terms))
    positive[np.searchsorted(terms, labelled)] = times
    strength = _association(positive, n, labels)
    kept = np.flatnonzero(strength >= MIN_ASSOCIATION)
    # Terms of which the labels say little so far learn more slowly.
    trust = np.minimum(1, strength[kept] / FULL_TRUST) ** 2
    # Most terms are not kept: only the places of kept ones get a row and a number.
    places = np.flatnonzero(np.isin(every, terms[kept]))
    at = np.searchsorted(terms[kept], every[places])
    rows = np.searchsorted(np.cumsum(sizes), places, side="right")
    del every, places
    first = np.searchsorted(rows, np.arange(len(documents) + 1))
    rng = np.random.default_rng(seed)
    values = np.concatenate([np.zeros((1, len(kept))), rng.normal(0, 0.01, (FACTORS, len(kept)))])
    seen = np.full(values.shape, 1e-6)
    share = np.clip(labels.mean() if len(labels) else 0.0, 1e-4, 1 - 1e-4)
    bias = float(np.log(share / (1 - share)))
    for _ in range(EPOCHS):
        order = rng.permutation(len(documents))
        for some in np.array_split(order, max(32, len(order) // 256)):
            if not len(some):
                continue
            own = np.concatenate([np.arange(first[i], first[i + 1]) for i in some])
            row, term = np.repeat(np.arange(len(some)), first[some + 1] - first[some]), at[own]
            vectors = values[1:, term]
            sums = np.stack([np.bincount(row, v, len(some)) for v in vectors])
            squares = np.bincount(row, (vectors * vectors).sum(axis=0), len(some))
            logits = bias + np.bincount(row, values[0, term], len(some)) + 0.5 * ((sums * sums).sum(axis=0) - squares)
            error = (_probability(logits) - labels[some]) / len(some)
            slopes = np.concatenate([error[row][None], error[row] * (sums[:, row] - vectors)])
            slopes = np.stack([np.bincount(term, g, len(kept)) for g in slopes])
            seen += slopes * slopes
            step = rate / np.sqrt(seen)
            step *= (slopes != 0) * trust
            values -= step * slopes
            values = np.sign(values) * np.maximum(np.abs(values) - step * shrink, 0)
            bias -= rate * float(error.sum())
    live = np.flatnonzero(np.abs(values).max(axis=0) > 1e-3) if len(kept) else kept
    return FactorizationMachine(bias, terms[kept][live], values[0, live], values[1:, live].T.copy())


def train(docs: DataFrame, labels: DataFrame, learn_from: Column) -> FactorizationMachine:
    """Fit the model to labelled documents for which ``learn_from`` holds.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0, 1 or null:
    unknown).  At most TRAINING_DOCUMENTS documents are used.
    """
    known = labels.where(F.col("toxic").isNotNull() & learn_from).select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    chosen = bounded_sample(known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), TRAINING_DOCUMENTS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in balanced(whole, 1, SCAN_BYTES):
                terms, rows = _terms(batch.column(1))
                first = np.searchsorted(rows, np.arange(batch.num_rows + 1))
                own = [np.unique(terms[a:b]).view(np.int32) for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(own, pa.list_(pa.int32()))], names=["doc_id", "toxic", "terms"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").mapInArrow(read, f"doc_id {kind}, toxic double, terms array<int>")
    path = new_work_path(docs.sparkSession, "toxicity")
    rows.write.parquet(path)
    # An executor trains, so that the driver holds the finished model only.
    learned = docs.sparkSession.read.parquet(path).coalesce(1).mapInArrow(_learn, "model binary").first()
    return pickle.loads(learned.model)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the model that fits all rows of doc_id, toxic and terms."""
    held = [b for b in batches if b.num_rows]
    documents, labels = [], np.zeros(0)
    if held:
        table = pa.Table.from_batches(held).sort_by([("doc_id", "ascending")])
        del held
        lists = table["terms"].combine_chunks()
        flat, ends = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint32), np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        documents, labels = np.split(flat, ends[:-1]), table["toxic"].to_numpy()
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(documents, labels))], pa.binary())], names=["model"])


def toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """doc_id and ``score``, the model's probability that the whole text is toxic.

    A null or empty text gets the score of a text without known terms.  Rows
    are scored one by one, repeated ones too; an empty table gives an empty
    result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training documents
    narrow = docs.select("doc_id", "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in balanced(whole, 1, SCAN_BYTES):
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1)))], names=["doc_id", "score"])

    return narrow.mapInArrow(score, T.StructType([narrow.schema[0], T.StructField("score", T.DoubleType())]))

"""Score whole documents with a recurrent language model and a word-frequency baseline.

Word counts and the network's training cover all training documents: in each
round every task trains on its own documents, and the weights are averaged.  The most frequent words (head words)
are predicted one by one by a gated recurrent network; for every other word it
predicts a class, given by the word's last letter, and the counts give the word
within the class.  Each class keeps some probability for words never seen, so
every text has a probability.

Only head words and a bounded table of frequent words are sent to all tasks.
Rarer words meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from delayscope.llm.gated_network import EPOCHS, STREAMS, WINDOW, GatedNetwork
from delayscope.llm.tokens import balanced
from delayscope.llm.words import BLANKS, hashed_words
from delayscope.session import new_work_path

HEAD_WORDS = 1024
TAIL_CLASSES = 32
#: Words whose counts every task holds, at most.
FREQUENT_WORDS = 1 << 20
#: Words a task trains the network on in each round, at least about.
TASK_WORDS = 1 << 20
SCAN_BYTES = 1 << 19
END = np.uint64(1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and tail class of every token, the end of each text included, and the limits of texts."""
    words = hashed_words(texts, BLANKS)
    first = words.first + np.arange(len(words.first))
    hashes, kinds = np.full(first[-1], END), np.zeros(first[-1], dtype=np.uint16)
    own = np.arange(len(words.hashes)) + words.rows
    hashes[own], kinds[own] = words.hashes, words.endings % TAIL_CLASSES
    return hashes, kinds, first


def count_words(texts: DataFrame) -> DataFrame:
    """word (hash), kind (tail class), n over a table with the one column text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.zeros((3, 0), dtype=np.int64)], 0
        for whole in batches:
            for batch in balanced(whole, 0, SCAN_BYTES):
                hashes, kinds, _ = _tokens(batch.column(0))
                found, at, n = np.unique(hashes, return_index=True, return_counts=True)
                held.append(np.stack([found.view(np.int64), kinds[at], n]))
                size += len(found)
                if size > 1 << 21:
                    held = [_summed(np.concatenate(held, axis=1))]
                    size = held[0].shape[1]
                    if size > 1 << 20:
                        yield _counted(held[0])
                        held, size = [held[0][:, :0]], 0
        yield _counted(_summed(np.concatenate(held, axis=1)))

    return texts.mapInArrow(count, "word long, kind int, n long").groupBy("word").agg(F.first("kind").alias("kind"), F.sum("n").alias("n"))


def _summed(rows: np.ndarray) -> np.ndarray:
    if not rows.shape[1]:
        return rows
    rows = rows[:, np.argsort(rows[0], kind="stable")]
    new = np.flatnonzero(np.concatenate([[True], np.diff(rows[0]) != 0]))
    return np.stack([rows[0, new], rows[1, new], np.add.reduceat(rows[2], new)])


def _counted(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows[0]), pa.array(rows[1].astype(np.int32)), pa.array(rows[2])], names=["word", "kind", "n"])


class _Vocabulary:
    """Frequent words with their counts; the head words come with their numbers."""

    def __init__(self, words: np.ndarray, kinds: np.ndarray, counts: np.ndarray):
        order = np.lexsort((words, -counts, words != END))  # the end of a text is word 0
        number = np.empty(len(words), dtype=np.int64)
        number[order] = np.arange(len(words))
        self.n_head = min(len(words), HEAD_WORDS)
        number = np.where(number < self.n_head, number, self.n_head + kinds)
        by_hash = np.argsort(words)
        self.words, self.counts, self.numbers = words[by_hash], counts[by_hash], number[by_hash].astype(np.uint16)
        # Where the hashes with the same upper bits begin: about one word, so there is little left to search.
        bits = len(words).bit_length()
        self.shift = np.uint64(64 - bits)
        self.begin = np.searchsorted(self.words, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def look_up(self, hashes: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count (0: not among the frequent words) of each token."""
        last = len(self.words) - 1
        at = np.minimum(self.begin[hashes >> self.shift], last)
        behind = np.flatnonzero(self.words[at] < hashes)
        while len(behind):
            behind = behind[at[behind] < last]
            at[behind] += 1
            behind = behind[self.words[at[behind]] < hashes[behind]]
        known = self.words[at] == hashes
        return np.where(known, self.numbers[at], self.n_head + kinds).astype(np.uint16), np.where(known, self.counts[at], 0)


def _train(network: GatedNetwork, numbers: DataFrame, total: int) -> None:
    """Train on all texts (numbers: two bytes a word), once in each round; tasks' weights count by their words."""
    if not total:
        return
    numbers = numbers.coalesce(-(-total // TASK_WORDS))
    tasks = numbers.rdd.getNumPartitions()
    steps = EPOCHS * max(1.0, total / tasks / (STREAMS * WINDOW))
    moments = {f"{k} {which}": np.zeros_like(v) for k, v in network.values.items() for which in ("one", "two")}
    done = 0.0
    for _ in range(EPOCHS):
        shared = numbers.sparkSession.sparkContext.broadcast((network, moments, done))

        def learn(rows: Iterator[Row]) -> Iterator[tuple[int, float, dict[str, np.ndarray]]]:
            start, means, before = shared.value
            own = GatedNetwork(start.n_head, start.n_tail, {k: v.copy() for k, v in start.values.items()})
            means = {k: v.copy() for k, v in means.items()}
            n, more = own.learn((np.frombuffer(r.numbers, np.uint16).astype(np.int64) for r in rows), means, before, steps)
            if n:
                yield n, n * more, {k: v * float(n) for k, v in (own.values | means).items()}

        n, more, sums = numbers.rdd.mapPartitions(learn).treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1], {k: v + b[2][k] for k, v in a[2].items()}))
        done += more / n
        for k, v in sums.items():
            (network.values if k in network.values else moments)[k] = (v / float(n)).astype(np.float32)


def score_documents(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Log-probability (base 10) of every whole text: ``base_score`` by word counts, ``score`` by the model.

    ``docs`` has doc_id and text; the model learns from the rows for which
    ``learn_from`` holds.  A null or empty text is just its end.  Also returned
    are n_tokens (words and the end), n_known (tokens that training documents
    hold) and train_tokens.  Repeated rows are scored one by one; an empty table
    gives an empty result, and without training documents all tokens are unknown.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "language_model")
    training = docs.where(F.coalesce(learn_from, F.lit(False)))
    count_words(training.select("text")).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")

    # From which count on words are few enough to send to all tasks.
    sizes = counts.groupBy("n").agg(F.count("*").alias("words"))
    sizes = sizes.withColumn("so_far", F.sum("words").over(Window.orderBy(F.desc("n"))))
    least, total, distinct = sizes.agg(F.min(F.when(F.col("so_far") <= FREQUENT_WORDS, F.col("n"))), F.sum(F.col("n") * F.col("words")), F.sum("words")).first()
    total, distinct = total or 0, distinct or 0
    frequent = counts.where((F.col("n") >= F.lit(least if least is not None else 1 << 62)) | (F.col("word") == int(END))).toArrow()
    words, kinds, n = (frequent[c].to_numpy().astype(t) for c, t in (("word", np.int64), ("kind", np.int64), ("n", np.int64)))
    words = words.view(np.uint64)
    if END not in words:
        words, kinds, n = np.append(words, END), np.append(kinds, 0), np.append(n, 0)
    vocabulary = _Vocabulary(words, kinds, n)

    # Of each tail class: tokens and distinct words beyond the head words.
    tokens, types = np.zeros(TAIL_CLASSES), np.zeros(TAIL_CLASSES)
    for row in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        tokens[row.kind], types[row.kind] = row.n, row.words
    head = np.lexsort((words, -n, words != END))[: vocabulary.n_head]
    np.subtract.at(tokens, kinds[head], n[head])
    np.subtract.at(types, kinds[head], n[head] > 0)
    within = np.log10(tokens + 0.5 * (types + 1))

    base = float(np.log10(total + 0.5 * (distinct + 1)))
    words_of = spark.sparkContext.broadcast(vocabulary)  # at most FREQUENT_WORDS counts

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = words_of.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in balanced(batch, 1, SCAN_BYTES):
                hashes, kinds, first = _tokens(part.column(1))
                number, count = vocabulary.look_up(hashes, kinds)
                n = np.diff(first)
                of = np.repeat(np.arange(part.num_rows), n)
                found, tail = count > 0, number >= vocabulary.n_head
                log = np.log10(count + 0.5)
                # Head words and others, as the network gives only the former's whole probability.
                heads, others = (np.bincount(of[s], log[s], part.num_rows) for s in (found & ~tail, found & tail))
                classes = np.bincount(of[tail], within[number[tail].astype(np.int64) - vocabulary.n_head], part.num_rows)
                missing = np.flatnonzero(~found)
                rare = pa.LargeListArray.from_arrays(np.searchsorted(of[missing], np.arange(part.num_rows + 1)), pa.array(hashes[missing].view(np.int64)))
                numbers = pa.LargeBinaryArray.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(2 * first), pa.py_buffer(number)])
                columns = [
                    part.column(0), part.column(2), pa.array(np.arange(row, row + len(n))), pa.array(n), pa.array(np.bincount(of[found], minlength=part.num_rows)),
                    pa.array(heads + others - n * base), pa.array(others - classes, pa.float64()), rare.cast(pa.list_(pa.int64())), numbers.cast(pa.binary()),
                ]
                row += len(n)
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "learn", "row", "n_tokens", "n_known", "base_score", "within", "rare", "numbers"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("learn")).mapInArrow(
        look_up, f"doc_id {kind}, learn boolean, row long, n_tokens long, n_known long, base_score double, within double, rare array<long>, numbers binary"
    )
    found.write.parquet(f"{path}/found")  # the row numbers stay as they are written
    found = spark.read.parquet(f"{path}/found")

    network = GatedNetwork(vocabulary.n_head, TAIL_CLASSES)
    network.start_from(np.concatenate([n[head], tokens]))
    _train(network, found.where("learn").select("numbers"), total)
    trained = spark.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            numbers = np.frombuffer(b"".join(batch.column("numbers").to_pylist()), np.uint16)
            model = trained.value.score(numbers, np.concatenate([[0], np.cumsum(sizes)])) / np.log(10)
            whole = pa.array(model + batch.column("within").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], whole], names=[*batch.schema.names[:5], "score"])

    scored = found.select("doc_id", "row", "n_tokens", "n_known", "base_score", "within", "numbers").mapInArrow(
        score, f"doc_id {kind}, row long, n_tokens long, n_known long, base_score double, score double"
    )
    scored.write.parquet(f"{path}/scored")
    scored = spark.read.parquet(f"{path}/scored")
    log = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    looked_up = found.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rest = looked_up.groupBy("row").agg(F.sum(log).alias("_log"), F.count("n").alias("_known"))
    more = F.coalesce("_log", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )

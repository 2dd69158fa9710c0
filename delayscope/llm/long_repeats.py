"""Remove every byte of a corpus that lies in a long string occurring twice.

Stretches of ``length`` bytes that could be equal are filed alike (see
``repeats``), run by run.  Runs with the same content repeat each other as they
are.  Of the rest, one copy of each content goes to the task that sorts the
suffixes of its file; suffixes with a common prefix of ``length`` bytes repeat.
A line that many texts share can file them all alike.  Files too large for a
task are dealt out anew, each stretch by the hash of all its bytes.
Texts travel only where a bit map of fixed size says that they are needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm.bit_maps import bit_map, marked
from delayscope.llm.repeats import intervals, runs, stretch_hashes
from delayscope.llm.suffixes import repeated_stretches
from delayscope.llm.tokens import balanced
from delayscope.session import new_work_path

SCAN_BYTES = 2 << 20
#: Bytes whose suffixes are sorted together, about; larger files are not sorted.
SORT_BYTES = 2 << 20
_SPANS = pa.list_(pa.int64())


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts, b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _find_runs(texts: DataFrame, length: int) -> DataFrame:
    """Runs of stretches filed alike, of texts (doc, text)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in balanced(whole, 1, SCAN_BYTES):
                found = runs(*_bytes(batch.column(1)), length)
                doc = batch.column(0).take(pa.array(found.pop("row")))
                yield pa.RecordBatch.from_arrays([doc, *(pa.array(v) for v in found.values())], names=["doc", *found])

    return texts.mapInArrow(find, "doc long, start long, n long, key long, content long, again boolean")


def _only(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """The texts (doc, text) of the listed docs, and some others."""
    shared = texts.sparkSession.sparkContext.broadcast(bit_map(docs))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(marked(batch.column(0).to_numpy().view(np.uint64), shared.value)))

    return texts.select("doc", "text").mapInArrow(keep, "doc long, text binary")


def _sort_files(strings: DataFrame, length: int) -> DataFrame:
    """key, content, spans: the starts within each string that another start of its file repeats."""

    def flush(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(s) for _, _, s in held])
        first = np.cumsum(sizes) - sizes
        n = sizes - length + 1
        starts = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
        flags = repeated_stretches(np.frombuffer(b"".join(s for _, _, s in held), np.uint8), starts, length)
        spans = [np.stack(intervals(f), axis=1).reshape(-1) for f in np.split(flags, np.cumsum(n)[:-1])]
        return pa.RecordBatch.from_arrays([pa.array([k for k, _, _ in held]), pa.array([c for _, c, _ in held]), pa.array(spans, _SPANS)], names=["key", "content", "spans"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and row[:2] == held[-1][:2]:
                    continue  # from a repeated row of the table
                if size > SORT_BYTES and row[0] != held[-1][0]:
                    yield flush(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield flush(held)

    files = strings.repartition("key").sortWithinPartitions("key", "content")
    return files.mapInArrow(sort, "key long, content long, spans array<long>")


def _starts(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and place in it of each stretch of ``length`` bytes, of strings of these sizes."""
    n = sizes - length + 1
    return np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def _match_stretches(strings: DataFrame, length: int, path: str) -> DataFrame:
    """The same as ``_sort_files``, for files of any size: equal stretches meet by their hash."""
    spark = strings.sparkSession
    strings.write.parquet(f"{path}/large")
    strings = spark.read.parquet(f"{path}/large")

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for whole in batches:
            for batch in balanced(whole, 2, SCAN_BYTES):
                data, offsets = _bytes(batch.column(2))
                row, at = _starts(np.diff(offsets), length)
                yield batch, row, at, stretch_hashes(data, offsets[row] + at, length)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, at, hashes in stretches(batches):
            # A string that comes twice, from a repeated row of the table, is one place.
            place = batch.column(1).to_numpy()[row] + at * 0x9E3779B97F4A7C1
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(place)], names=["hash", "place"])

    met = strings.mapInArrow(places, "hash long, place long").groupBy("hash").agg(F.min("place").alias("one"), F.max("place").alias("other"))
    met.where("one != other").select("hash").write.parquet(f"{path}/met")
    met = spark.read.parquet(f"{path}/met")
    shared = spark.sparkContext.broadcast(bit_map(met))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, at, hashes in stretches(batches):
            may = marked(hashes, shared.value)
            of = pa.array(row[may])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(of), batch.column(1).take(of), pa.array(at[may]), pa.array(hashes[may].view(np.int64))], names=["key", "content", "at", "hash"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for at in batch.column(2).to_pylist():
                flags = np.zeros(max(at) + 1, dtype=bool)
                flags[at] = True
                spans.append(np.stack(intervals(flags), axis=1).reshape(-1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, _SPANS)], names=["key", "content", "spans"])

    again = strings.mapInArrow(possible, "key long, content long, at long, hash long").join(met, "hash", "left_semi")
    return again.groupBy("key", "content").agg(F.collect_set("at").alias("at")).mapInArrow(joined, "key long, content long, spans array<long>")


def remove_long_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """What is left of each text without the bytes in strings that occur elsewhere.

    ``docs`` has doc_id and text (UTF-8 bytes; null: empty).  A byte goes if a
    string of ``length`` bytes that covers it also starts at another place of
    any text, its own included.  Returns doc_id, n_bytes, n_removed, n_spans
    (unbroken stretches removed), ``kept`` (the remaining bytes) and its
    SHA-256.  Rows are texts of their own, so repeated long ones lose
    everything; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "long_repeats")
    # A text is known by its content: equal texts lose the same bytes.
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")).withColumn("doc", F.xxhash64("text", F.length("text")))
    _find_runs(texts.select("doc", "text"), length).write.parquet(f"{path}/runs")
    found = spark.read.parquet(f"{path}/runs")

    contents = found.groupBy("key", "content").agg(F.count("*").alias("times"), F.max("again").alias("again"), F.min(F.struct("doc", "start", "n")).alias("one"))
    single = F.col("times") == 1
    keys = contents.groupBy("key").agg(F.count("*").alias("_contents"), F.max(single).alias("_single"), F.max(single & F.col("again")).alias("_again"), (F.sum(F.col("one.n") + (length - 1)) > SORT_BYTES).alias("large"))
    keys = keys.where((F.col("_single") & (F.col("_contents") > 1)) | F.col("_again")).select("key", "large")
    whole = contents.where("times > 1").select("key", "content", F.lit(True).alias("whole"))
    contents.join(keys, "key").select("key", "content", "large", "one.*").write.parquet(f"{path}/open")
    opened = spark.read.parquet(f"{path}/open")

    def strings(opened: DataFrame) -> DataFrame:
        """Cut the strings of open files out of their texts."""
        wanted = opened.groupBy("doc").agg(F.collect_list(F.struct("key", "content", "start", "n")).alias("cuts"))
        cut = F.col("c.start") + 1, F.col("c.n") + (length - 1)
        return (
            _only(texts, opened.select("doc"))
            .join(wanted, "doc")
            .select("text", F.explode("cuts").alias("c"))
            .select("c.key", "c.content", F.substring("text", cut[0].cast("int"), cut[1].cast("int")).alias("string"))
        )

    _sort_files(strings(opened.where("NOT large")), length).write.parquet(f"{path}/sorted")
    spans = spark.read.parquet(f"{path}/sorted").where(F.size("spans") > 0)
    large = opened.where("large")
    if not large.isEmpty():
        _match_stretches(strings(large), length, path).write.parquet(f"{path}/matched")
        spans = spans.unionAll(spark.read.parquet(f"{path}/matched"))

    # Begin and end of repeated starts, run by run.
    same = found.join(whole, ["key", "content"]).select("doc", "start", F.array(F.lit(0).cast("long"), "n").alias("spans"))
    partly = found.join(spans, ["key", "content"]).join(whole, ["key", "content"], "left_anti").select("doc", "start", "spans")
    gone = same.unionAll(partly).distinct().groupBy("doc").agg(F.collect_list(F.struct("start", "spans")).alias("gone"))
    gone.write.parquet(f"{path}/gone")
    gone = spark.read.parquet(f"{path}/gone")
    shared = spark.sparkContext.broadcast(bit_map(gone.select("doc")))

    def rest(batches: Iterator[pa.RecordBatch], touched: bool) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            if not touched:
                may = np.zeros(whole.num_rows, dtype=bool)
                may[marked(whole.column("doc").to_numpy().view(np.uint64), shared.value)] = True
                whole = whole.filter(pa.array(~may))
            rows = []
            lists = whole.column("gone").to_pylist() if touched else [None] * whole.num_rows
            for text, runs_of in zip(whole.column("text"), lists):
                data, removed, n = text.as_py(), 0, 0
                if runs_of:
                    change = np.zeros(len(data) + 1, dtype=np.int32)
                    for run in runs_of:
                        bounds = np.array(run["spans"]) + run["start"]
                        np.add.at(change, bounds[::2], 1)
                        np.add.at(change, bounds[1::2] - 1 + length, -1)
                    covered = np.cumsum(change[:-1]) > 0
                    removed, n = int(covered.sum()), len(intervals(covered)[0])
                    rows.append((len(data), removed, n, np.frombuffer(data, np.uint8)[~covered].tobytes()))
                else:
                    rows.append((len(data), 0, 0, data))
            columns = list(zip(*rows)) or [[]] * 4
            digests = [hashlib.sha256(k).hexdigest() for k in columns[3]]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([whole.column("doc_id"), *map(pa.array, columns, kinds), pa.array(digests, pa.string())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    untouched = texts.mapInArrow(lambda batches: rest(batches, False), schema)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(marked(batch.column("doc").to_numpy().view(np.uint64), shared.value)))

    possible = texts.mapInArrow(keep, texts.schema)
    return untouched.unionAll(possible.join(gone, "doc", "left").mapInArrow(lambda batches: rest(batches, True), schema))

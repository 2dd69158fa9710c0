"""Token-id files: one compressed frame per document, with an index to reach it.

A token file is a folder of two Parquet tables that any store Spark writes to
can hold:

``dictionary``
    one row: the Zstandard dictionary shared by all frames, its hash, the bytes
    per id and the end id.
``blocks``
    runs of documents in ascending id order.  ``shard`` and ``block`` order the
    runs; ``doc_ids``, ``token_ends`` and ``frame_ends`` are the index (per
    document: its id, and where its tokens and its frame end), ``frames`` the
    frames one after the other.  ``first_id`` and ``last_id`` let a reader skip
    blocks, and a single document is read by decompressing its frame alone.

Ids are little-endian unsigned integers of two bytes where the vocabulary
allows it, else four.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayscope.llm.sampling import bounded_sample
from delayscope.llm.tokens import balanced, encoder, read_tokenizer

#: Documents the dictionary is trained on (with small hashes of their ids), and its size in bytes.
DICTIONARY_DOCUMENTS = 256
DICTIONARY_BYTES = 64 << 10
#: Frames of a block: bytes and documents.
BLOCK_BYTES = 4 << 20
BLOCK_DOCUMENTS = 4096
LEVEL = 1

BLOCKS = (
    "shard int, block int, dictionary_hash string, first_id long, last_id long, n_tokens long, "
    "doc_ids array<long>, token_ends array<long>, frame_ends array<long>, frames binary"
)


def _train(samples: list[bytes]) -> bytes:
    """A dictionary for the samples; none (empty) where they are too few to learn from."""
    pieces = [s[i : i + 8192] for s in samples for i in range(0, len(s), 8192)]
    if len(pieces) < 16:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b""


def _shards(docs: DataFrame, n: int) -> list[int]:
    """Ids that divide the documents into n runs of about equal number."""
    if n < 2:
        return []
    cuts = docs.select(F.percentile_approx("doc_id", [k / n for k in range(1, n)], 10 * n)).first()[0]
    return sorted(set(cuts or []))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode every whole text and write its ids to a new token file at ``path``.

    ``end_id`` follows each text; a null or empty text leaves only that.  Ids
    of documents are integers, a null id comes first, and repeated rows are
    written one by one in a fixed order.  An empty table gives a file without
    blocks.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    tokenizer = read_tokenizer(tokenizer_file)
    coder = encoder(*tokenizer)
    width = 2 if max(coder.size, end_id + 1) <= 1 << 16 else 4
    kind = f"<u{width}"
    sample = bounded_sample(narrow, DICTIONARY_DOCUMENTS)
    texts = pa.array([r.text for r in sample.collect()], pa.string())
    dictionary = _train([ids.astype(kind).tobytes() for ids in coder.encode(texts).texts()])
    name = f"{zlib.crc32(dictionary):08x}"
    about = spark.createDataFrame([(name, bytearray(dictionary), width, end_id)], "hash string, dictionary binary, width int, end_id long")
    about.coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((tokenizer, dictionary))  # a tokenizer file and at most 64 KB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, dictionary = shared.value
        coder = encoder(*tokenizer)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None, write_dict_id=False)
        end = np.array([end_id], dtype=kind)
        for whole in batches:
            for batch in balanced(whole, 1):
                coded = coder.encode(batch.column(1))
                frames = [packer.compress(np.concatenate([ids.astype(kind), end]).tobytes()) for ids in coded.texts()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(coded.counts() + 1, pa.int64()), pa.array(frames, pa.binary())], names=["doc_id", "n_tokens", "frame"]
                )

    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = _shards(narrow, n)
    shard = F.coalesce(F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < F.col("doc_id"))), F.lit(0)) if cuts else F.lit(0)
    framed = narrow.mapInArrow(encode, "doc_id long, n_tokens long, frame binary")
    ordered = (
        framed.withColumn("shard", F.when(F.col("doc_id").isNull(), 0).otherwise(shard).cast("int"))
        .repartitionById(len(cuts) + 1, "shard")
        .sortWithinPartitions("shard", "doc_id", "n_tokens", "frame")
    )
    ordered.mapInArrow(_packer(name), BLOCKS).write.parquet(f"{path}/blocks")


def _packer(name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gathers sorted frames into blocks; at most one block is held."""
    schema = pa.schema(
        [("shard", pa.int32()), ("block", pa.int32()), ("dictionary_hash", pa.string()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("n_tokens", pa.int64())]
        + [(c, pa.list_(pa.int64())) for c in ("doc_ids", "token_ends", "frame_ends")]
        + [("frames", pa.binary())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, held, size = None, 0, [], 0

        def row() -> pa.RecordBatch:
            ids, tokens, frames = zip(*held)
            known = [i for i in ids if i is not None]
            ends = [np.cumsum(x, dtype=np.int64).tolist() for x in (tokens, [len(f) for f in frames])]
            values = [shard, block, name, min(known, default=None), max(known, default=None), ends[0][-1], list(ids), *ends, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

        for batch in batches:
            for doc_id, n_tokens, frame, own in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (own != shard or size + len(frame) > BLOCK_BYTES or len(held) >= BLOCK_DOCUMENTS):
                    yield row()
                    block, held, size = block + 1 if own == shard else 0, [], 0
                shard = own
                held.append((doc_id, n_tokens, frame))
                size += len(frame)
        if held:
            yield row()

    return pack


def _decode(spark: SparkSession, path: str, schema: str, kind: pa.DataType, make: Callable[[np.ndarray], object], only: list[int] | None) -> DataFrame:
    about = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, width, name = bytes(about.dictionary), about.width, about.hash
    wanted = None if only is None else set(only)
    blocks = spark.read.parquet(f"{path}/blocks")
    # Tokens before each block: shards and blocks are few beside documents, and shards are added up first.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("_n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select(F.col("shard").alias("_shard"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shard_start"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(F.col("shard").alias("_shard"), F.col("block").alias("_block"), F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("_start"))
    starts = starts.join(shards, "_shard").withColumn("_start", F.col("_start") + F.col("_shard_start"))
    if only is not None:
        blocks = blocks.where(F.exists(F.array(*[F.lit(i).cast("long") for i in only]), lambda i: i.between(F.col("first_id"), F.col("last_id"))) if only else F.lit(False))
    placed = blocks.join(starts, (F.col("shard") == F.col("_shard")) & (F.col("block") == F.col("_block")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for batch in batches:
            for i in range(batch.num_rows):
                if batch.column("dictionary_hash")[i].as_py() != name:
                    raise ValueError("the block was compressed with another dictionary")
                start, frames = batch.column("_start")[i].as_py(), batch.column("frames")[i].as_buffer()
                ids, token_ends, frame_ends = (batch.column(c)[i].as_py() for c in ("doc_ids", "token_ends", "frame_ends"))
                rows = [k for k in range(len(ids)) if wanted is None or ids[k] in wanted]
                for at in range(0, len(rows), 256):
                    some, made = rows[at : at + 256], []
                    for k in some:
                        a = frame_ends[k - 1] if k else 0
                        made.append(make(np.frombuffer(reader.decompress(frames[a : frame_ends[k]]), dtype=f"<u{width}")))
                    first = [token_ends[k - 1] if k else 0 for k in some]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([ids[k] for k in some], pa.int64()),
                            pa.array([start + a for a in first], pa.int64()),
                            pa.array([token_ends[k] - a for k, a in zip(some, first)], pa.int64()),
                            pa.array(made, kind),
                        ],
                        names=["doc_id", "start", "n_tokens", "value"],
                    )

    columns = ("dictionary_hash", "_start", "frames", "doc_ids", "token_ends", "frame_ends")
    return placed.select(*columns).mapInArrow(decode, f"doc_id long, start long, n_tokens long, value {schema}")


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a token file: doc_id, start (tokens of all documents before it), n_tokens, ids.

    With ``doc_ids`` only their blocks are read and only their frames decompressed.
    """
    found = _decode(spark, path, "array<long>", pa.list_(pa.int64()), lambda ids: ids.astype(np.int64), doc_ids)
    return found.withColumnRenamed("value", "ids")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of each document's ids as little-endian four-byte integers."""
    found = _decode(spark, path, "long", pa.int64(), lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), None)
    return found.withColumnRenamed("value", "ids_crc32")

"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint has 64 bits: bit i is set where more than half of the hashes of a
document's word shingles set it.  Documents whose fingerprints differ in at
most ``max_bits`` bits are linked, and linked documents form components.

The 64 bits are divided into ``max_bits`` + 4 blocks.  Fingerprints that differ
in ``max_bits`` bits agree outside some ``max_bits`` of these blocks, so they
meet in one of the groups of equal remaining bits.  A group's fingerprints
differ only in the chosen blocks (22 bits for two differing bits), which bounds
its size whatever the data.  Within a group the sorted fingerprints are a
binary trie.  The join walks pairs of its nodes down bit by bit, adds up the
bits in which the two sides differ and drops a pair of nodes once they are more
than allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayscope.llm.components import components
from delayscope.session import new_work_path

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEED = 42
#: Pairs of trie nodes that are walked down together.
FRONTIER = 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text; zero for a text without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) + np.arange(len(words))).tolist()
        starts = [0, *(e + 1 for e in ends)]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1 :])]
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint) of every whole text; a null text has no words."""
    narrow = docs.select(id_column, text_column)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1).cast(pa.binary()), b"")
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=[id_column, "fingerprint"])

    return narrow.mapInArrow(make, T.StructType([narrow.schema[0], T.StructField("fingerprint", T.LongType())]))


def _layout(max_bits: int) -> list[tuple[int, list[int]]]:
    """For each choice of blocks: the mask of all other bits, and the chosen bits from the highest."""
    blocks = np.array_split(np.arange(63, -1, -1), max_bits + 4)
    chosen = [np.concatenate([blocks[i] for i in some]) if some else np.zeros(0, int) for some in combinations(range(len(blocks)), max_bits)]
    return [((1 << 64) - 1 - sum(1 << int(b) for b in bits), [int(b) for b in bits]) for bits in chosen]


def close_pairs(values: np.ndarray, bounds: np.ndarray, bits: list[int], max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (a, b) of values of one group that differ in at most ``max_bits`` bits.

    ``values`` are sorted and distinct within each group; ``bounds`` are the
    groups' limits.  A group's values differ in ``bits`` only.
    """
    ones = [np.concatenate([[0], np.cumsum((values >> np.uint64(b)) & np.uint64(1), dtype=np.int64)]) for b in bits]
    lo, hi = bounds[:-1], bounds[1:]
    some = hi - lo > 1
    # A pair of nodes: the ranges of values below them, and the bits in which they differ so far.
    stack = [(0, np.stack([lo[some], hi[some], lo[some], hi[some], np.zeros(int(some.sum()), np.int64)]))]
    while stack:
        level, nodes = stack.pop()
        if nodes.shape[1] > FRONTIER:
            stack += [(level, nodes[:, i : i + FRONTIER]) for i in range(0, nodes.shape[1], FRONTIER)]
            continue
        if not nodes.shape[1]:
            continue
        if level == len(bits):
            yield nodes[0], nodes[2]
            continue
        a, b, c, d, used = nodes
        count = ones[level]
        ab, cd = b - (count[b] - count[a]), d - (count[d] - count[c])
        same = a == c
        down = [
            np.stack([a, ab, c, cd, used]),
            np.stack([ab, b, cd, d, used]),
            np.stack([a, ab, cd, d, used + 1]),
            np.stack([ab, b, c, cd, used + 1])[:, ~same],
        ]
        down = np.concatenate(down, axis=1)
        a, b, c, d, used = down
        alive = (b > a) & (d > c) & (used <= max_bits) & ~((a == c) & (b - a == 1))
        stack.append((level + 1, down[:, alive]))


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between the first ids of fingerprints within ``max_bits`` bits of each other."""
    layout = _layout(max_bits)
    masks = np.array([m for m, _ in layout], dtype=np.uint64)
    signed = masks.view(np.int64).tolist()
    groups = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("rest")) for i, m in enumerate(signed)]))
    spread = prints.select(groups.alias("g"), "fingerprint", "first_id").select("g.choice", "g.rest", "fingerprint", "first_id")

    def join(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        for choice in np.unique(rows[0]).tolist():
            part = rows[:, rows[0] == choice]
            values = part[2].view(np.uint64)
            order = np.lexsort((values, part[1]))
            rest, values, ids = part[1][order], values[order], part[3][order]
            bounds = np.concatenate([[0], np.flatnonzero(np.diff(rest)) + 1, [len(rest)]])
            for a, b in close_pairs(values, bounds, layout[choice][1], max_bits):
                # Of the groups in which a pair meets, only the first reports it.
                differ = values[a] ^ values[b]
                first = np.full(len(a), -1)
                for k in range(choice, -1, -1):
                    first[(differ & masks[k]) == 0] = k
                own = first == choice
                yield pa.RecordBatch.from_arrays([pa.array(ids[a[own]]), pa.array(ids[b[own]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((4, 0), dtype=np.int64)
        for batch in batches:
            new = np.stack([c.cast(pa.int64()).to_numpy(zero_copy_only=False) for c in batch.columns])
            held = np.concatenate([held, new], axis=1)
            last = np.flatnonzero((held[0] != held[0, -1]) | (held[1] != held[1, -1])) if held.shape[1] else []
            if len(last):  # the last group may go on in the next batch
                yield from join(held[:, : last[-1] + 1])
                held = held[:, last[-1] + 1 :]
        if held.shape[1]:
            yield from join(held)

    return spread.repartition("choice", "rest").sortWithinPartitions("choice", "rest").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint and component of every document: id, ``fingerprint`` (hex), ``component_id``.

    ``component_id`` is the smallest id that can be reached over links, its own
    included.  Texts without words (null, empty, blank) have fingerprint zero
    and are linked like any others.  Ids are integers; repeated rows stay
    repeated, and a row whose id is null belongs to the component of its
    fingerprint without naming it.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "simhash")
    fingerprints(docs, shingle_words, id_column, text_column).write.parquet(path)
    stored = spark.read.parquet(path)
    # Equal fingerprints are one node, named by the smallest id that has it.
    prints = stored.groupBy("fingerprint").agg(F.min(id_column).cast("long").alias("first_id"))
    found = components(_links(prints.where("first_id IS NOT NULL"), max_bits))
    named = prints.join(found, F.col("first_id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return stored.join(named, "fingerprint").select(id_column, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

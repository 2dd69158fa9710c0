"""A trie of the beginnings that conversations share, and what sharing them saves.

Every distinct sequence of first turns is a node.  Two running hashes name the
sequences; the turns are sorted and cut into ranges, so even one very long
conversation is hashed by many tasks, each going on from what the ranges before
it hold.

What lies below a node comes from an Euler tour: every node is entered and
left once, and each of these arcs knows the next.  Sums along this one list
(``list_ranking``) give every subtree's leaves and savings as a difference
between entering and leaving it, whatever the tree's shape.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.llm.joins import join_by_key
from delayscope.llm.list_ranking import sums_to_end
from delayscope.session import new_work_path

WORD = r"[^\x20\x09-\x0D]+"
#: A node's children are put in order by groups of at most this many (a power of two).
SIBLING_BITS = 12
#: Conversation ids that are written out together.
LISTED_IDS = 4096

_BASE = 0x9E3779B97F4A7C15
_ALL = (1 << 64) - 1
_HASHES = ("one", "two")


def _sequences(turns: DataFrame, path: str) -> DataFrame:
    """conv_id, depth, words and the hashes of the first ``depth`` turns (one, two) and of those before (up_one, up_two)."""
    spark = turns.sparkSession
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    words = F.regexp_count(text, F.lit(WORD)).cast("long")
    narrow = turns.select(F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(2), role, text).alias("two"), words.alias("words"))
    order = ["conv_id", F.asc_nulls_first("turn"), *_HASHES]
    names = ["conv_id", "depth", "words", *_HASHES, *(f"up_{h}" for h in _HASHES), "part"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        open_id, before, sums = None, 0, [0, 0]
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            ids, words = batch.column(0).to_numpy(), batch.column(3)
            new = np.append(True, ids[1:] != ids[:-1])
            first = np.flatnonzero(new)
            if ids[0] != open_id:
                before, sums = 0, [0, 0]
            start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
            depth = np.arange(n) - start + np.where(start == 0, before, 0)
            columns = []
            for k in (0, 1):
                power = np.cumprod(np.append(np.uint64(1), np.full(n - 1, _BASE, np.uint64)))
                shift = np.uint64(pow(_BASE, before, 1 << 64))
                scaled = batch.column(1 + k).to_numpy().view(np.uint64) * power[np.arange(n) - start] * np.where(start == 0, shift, np.uint64(1))
                running = np.append(np.uint64(0), np.cumsum(scaled, dtype=np.uint64))
                own = running[1:] - running[start] + np.where(start == 0, np.uint64(sums[k]), np.uint64(0))
                columns.append((own, own - scaled))
                sums[k] = int(own[-1])
            open_id, before = ids[-1], int(depth[-1]) + 1
            arrays = [batch.column(0), pa.array(depth + 1), words, *(pa.array(c[i].view(np.int64)) for i in (0, 1) for c in columns), pa.array(np.full(n, part))]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    ranges = narrow.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", *_HASHES, "words")
    schema = ", ".join(f"{c} long" for c in names)
    ranges.mapInArrow(run, schema).write.parquet(f"{path}/ranges")
    found = spark.read.parquet(f"{path}/ranges")

    # Where a range goes on with the conversation that the one before ends with: what came before, by range.
    last = F.max(F.struct("conv_id", "depth", *_HASHES)).alias("last")
    carried, open_id, before, sums = {}, None, 0, (0, 0)
    for row in found.groupBy("part").agg(F.min("conv_id").alias("first"), last).orderBy("part").collect():
        if row.first == open_id:
            carried[row.part] = open_id, before, sums
        if row.last.conv_id != open_id:
            open_id, before, sums = row.last.conv_id, 0, (0, 0)
        shift = pow(_BASE, before, 1 << 64)
        sums = tuple((s + row.last[h] * shift) & _ALL for s, h in zip(sums, _HASHES))
        before += row.last.depth
    if not carried:
        return found.drop("part")

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_numpy().copy() for c in names]
            for part in np.unique(columns[-1]).tolist():
                if part in carried:
                    conversation, before, sums = carried[part]
                    own = (columns[-1] == part) & (columns[0] == conversation)
                    columns[1][own] += before
                    for k, s in zip((3, 4, 5, 6), sums * 2):
                        columns[k][own] = (columns[k][own].view(np.uint64) * np.uint64(pow(_BASE, before, 1 << 64)) + np.uint64(s)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return found.mapInArrow(carry, schema).drop("part")


def _ends(sequences: DataFrame, ids: DataFrame) -> DataFrame:
    """one, two, ends_sha256: a digest of the ids of the conversations that end with each sequence."""
    last = sequences.groupBy("conv_id").agg(F.max(F.struct("depth", *_HASHES)).alias("last"))
    ends = ids.join(last, "conv_id", "left").select(*(F.coalesce(f"last.{h}", F.lit(0).cast("long")).alias(h) for h in _HASHES), "conv_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two, ids = (c.to_numpy() for c in batch.columns)
            new = np.flatnonzero(np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1]))) if len(one) else np.zeros(0, np.int64)
            cuts = np.union1d(new, np.arange(0, len(one), LISTED_IDS))
            listed = [",".join(map(str, part.tolist())) for part in np.split(ids, cuts[1:])] if len(one) else []
            yield pa.RecordBatch.from_arrays([*(pa.array(c[cuts]) for c in (one, two, ids)), pa.array(listed, pa.string())], names=["one", "two", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = []
        for (one, two), parts in groupby(rows, key=lambda row: row[:2]):
            sha = hashlib.sha256(next(parts)[2].encode())
            for _, _, ids in parts:
                sha.update(b"," + ids.encode())
            found.append((one, two, sha.hexdigest()))
            if len(found) == LISTED_IDS:
                yield _digests(found)
                found = []
        yield _digests(found)

    order = (*_HASHES, "conv_id")
    lists = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, "one long, two long, first long, ids string")
    lists = lists.repartition(*_HASHES).sortWithinPartitions(*_HASHES, "first").select(*_HASHES, "ids")
    return lists.mapInArrow(digest, "one long, two long, ends_sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    one, two, sha = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(sha, pa.string())], names=["one", "two", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie: one row for each distinct sequence of first turns, and one for the root.

    ``turns`` has conv_id, turn, role and text.  Turns follow ``turn``, nulls
    first; those with the same number follow a hash of what they say.  A null
    role or text is empty, and repeated rows are turns of their own.
    ``conversations`` may list all conversations (conv_id), for those without
    turns, which belong to the root only.

    A node is named by ``conv_id``, its smallest member, and ``depth``.
    ``parent_conv_id`` is the name of the node above at ``depth`` - 1 (null for
    the root), n_convs counts the members, n_children the nodes right below.
    For the node and all below it, n_nodes and n_leaves count nodes and those
    without children, and ``saved_tokens`` adds up the words of last turns that
    sharing them saves.  ``ends_sha256`` is a digest of the comma-separated ids
    of the conversations that end there.  An empty table has no nodes.
    """
    spark = turns.sparkSession
    path = new_work_path(spark, "conversation_trie")
    sequences = _sequences(turns, path)
    ids = sequences.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.unionAll(conversations.select(F.col("conv_id").cast("long"))).distinct()
    members = F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    shared = sequences.groupBy(*_HASHES).agg(*members, *(F.min(c).alias(c) for c in ("depth", "words", "up_one", "up_two")))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = ids.agg(*members).where("n_convs > 0").select(zero.alias("one"), zero.alias("two"), "conv_id", "n_convs", zero.alias("depth"), zero.alias("words"), none.alias("up_one"), none.alias("up_two"))
    place, above = F.struct("one", "two").alias("place"), F.when(F.col("depth") > 0, F.struct(F.col("up_one").alias("one"), F.col("up_two").alias("two"))).alias("above")
    shared.unionByName(root).select(F.monotonically_increasing_id().alias("node"), place, above, "conv_id", "n_convs", "depth", "words").write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")

    parents = spark.read.parquet(f"{path}/nodes").select(F.col("place").alias("above"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    join_by_key(nodes, parents, "above").withColumn("family", F.shiftright("node", SIBLING_BITS)).write.parquet(f"{path}/linked")
    linked = spark.read.parquet(f"{path}/linked")

    # The child after each: the next of its group, or the first of its parent's next group.
    below = linked.where("parent IS NOT NULL")
    groups = below.groupBy("parent", "family").agg(F.min("node").alias("eldest"), F.count("*").alias("children"))
    groups = groups.withColumn("next_eldest", F.lead("eldest").over(Window.partitionBy("parent").orderBy("family")))
    in_group = below.select("node", "parent", "family", F.lead("node").over(Window.partitionBy("parent", "family").orderBy("node")).alias("_next"))
    following = in_group.join(groups, ["parent", "family"]).select("node", F.coalesce("_next", "next_eldest").alias("sibling"))
    families = groups.groupBy("parent").agg(F.min("eldest").alias("child"), F.sum("children").alias("n_children")).withColumnRenamed("parent", "node")
    known = linked.select("node", "parent", "parent_conv_id", "place", "conv_id", "depth", "n_convs", "words")
    known.join(following, "node", "left").join(families, "node", "left").write.parquet(f"{path}/tree")
    tree = spark.read.parquet(f"{path}/tree")

    # Arc 2n enters node n, arc 2n + 1 leaves it.
    entering, leaving = F.col("node") * 2, F.col("node") * 2 + 1
    enter = tree.select(
        entering.alias("id"), F.coalesce(F.col("child") * 2, leaving).alias("after"), F.lit(1).cast("long").alias("n_nodes"),
        F.col("child").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    leave = tree.select(leaving.alias("id"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("after"), *(zero.alias(c) for c in ("n_nodes", "n_leaves", "saved_tokens")))
    sums = ["n_nodes", "n_leaves", "saved_tokens"]
    tour = sums_to_end(enter.unionByName(leave), sums, f"{path}/tour")
    sign = F.when(F.col("id") % 2 == 0, 1).otherwise(-1)
    subtrees = tour.groupBy(F.shiftright("id", 1).alias("node")).agg(*(F.sum(F.col(c) * sign).alias(c) for c in sums))
    ends = _ends(sequences, ids).select(place, "ends_sha256")
    return tree.join(subtrees, "node").join(ends, "place", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"), "n_nodes",
    )

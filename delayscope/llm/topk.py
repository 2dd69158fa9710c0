"""Exact top-k search by inner product with the threshold algorithm.

Candidates are dealt into blocks of bounded size.  A block keeps, for each
dimension, the order of its values.  A query goes down all these lists at once,
scores every vector it meets and stops when even a vector made of the next
values of all lists could not reach its k-th best score.  The best k of each
block then compete for the final k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that meet in one task at most, about.
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 2048
FIRST_DEPTH = 32
#: Whole numbers up to which doubles hold all others exactly.
EXACT = 1 << 53


class SortedLists:
    """A block of vectors with the order of its values in every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)
        self.largest = float(np.abs(self.vectors).max(initial=0))

    def top(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but the query's own, ties to the smaller id."""
        n, dims = self.vectors.shape
        # Doubles hold these sums exactly, else Python's integers do.
        table, values, kind = self.vectors, self.values, np.int64
        if dims * self.largest * float(np.abs(query).max(initial=0)) >= EXACT:
            (table, values, query), kind = (np.frompyfunc(int, 1, 1)(x) for x in (table, values, query)), object
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        met, scored = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
        scored[self.ids == own_id] = True
        at, scores, depth, done = np.zeros(0, np.int64), np.zeros(0, kind), FIRST_DEPTH, 0
        while True:
            depth = min(depth, n)
            met[self.order[n - depth : n - done][:, up]] = True
            met[self.order[done:depth][:, down]] = True
            if depth == n:
                met[:] = True
            new = np.flatnonzero(met & ~scored)
            scored[new] = True
            at = np.concatenate([at, new])
            scores = np.concatenate([scores, (table[new] @ query).astype(kind)])
            best = np.lexsort((at, -scores))[:k]
            at, scores = at[best], scores[best]
            if depth == n:
                break
            bound = int(values[n - depth, up] @ query[up] + values[depth - 1, down] @ query[down])
            if len(scores) == k and scores[-1] > bound:
                break
            done, depth = depth, depth * 2
        return self.ids[at], scores


def top_k_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The k nearest rows of each query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding.  Components become whole numbers,
    ``floor(scale * x)``, and the score is their inner product.  Vectors that
    are null, empty or hold a null or non-finite component take no part, nor do
    rows without an id; rows that repeat an id count once, and a query only
    meets vectors of its own length.  A score that does not fit a long fails.  A query with fewer than k
    partners gets them all; an empty table gives an empty result.
    """
    # Rounded down in the tasks: Spark would make longs of them, which large components do not fit.
    parts = F.transform("embedding", lambda x: F.lit(scale) * x.cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
    whole = whole.select("vec_id", parts.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("dims", F.size("vector"))
    queries = whole.where(is_query)
    n, m = whole.count(), queries.count()
    blocks, groups = max(1, -(-n // BLOCK_VECTORS)), max(1, -(-m // BLOCK_QUERIES))
    place = F.xxhash64("vec_id")

    def spread(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = whole.withColumn("block", F.pmod(place, F.lit(blocks)).cast("int")).withColumn("group", spread(groups))
    right = queries.withColumn("group", F.pmod(place, F.lit(groups)).cast("int")).withColumn("block", spread(blocks))

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        if own.num_rows and asked.num_rows:
            lists = SortedLists(*_matrix(own))
            found = [(i, *lists.top(q, i, k)) for i, q in zip(*(x if x.ndim > 1 else x.tolist() for x in _matrix(asked)))]
        sizes = [len(ids) for _, ids, _ in found]
        columns = [np.repeat(np.array([i for i, _, _ in found], np.int64), sizes), *(np.concatenate([f[c] for f in found] or [np.zeros(0, np.int64)]) for c in (1, 2))]
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("query_id", "vec_id", "score"), columns)})

    keys = ("block", "group", "dims")
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    lists = table["vector"].combine_chunks()
    return table["vec_id"].to_numpy().astype(np.int64), np.floor(lists.flatten().to_numpy()).reshape(table.num_rows, -1)

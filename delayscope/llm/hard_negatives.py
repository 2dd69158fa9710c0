"""Mine hard negatives: vectors of another label that come close to an anchor, but not as close as its positives.

Vectors are dealt into blocks of bounded size, in which a vertical scan
(``vertical_scan``) finds each anchor's best.  Blocks take their turn in rounds,
each about eight times as large as the one before.  Anchors bring along the
scores that they have reached, so later blocks drop most vectors early and
report only what is better.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayscope.llm.vertical_scan import Columns
from delayscope.session import new_work_path

#: Vectors of a block and anchors that visit it together, at most, about.
BLOCK_VECTORS = 1 << 15
GROUP_ANCHORS = 1 << 15
#: Blocks that a table of some size has at least, so that small tables are searched side by side.
SOME_BLOCKS = 8
SOME_VECTORS = 1 << 10
ROUND_GROWTH = 8
ANY_SCORE = (-np.inf, np.inf)


def _matrix(table: pa.Table) -> np.ndarray:
    return np.floor(table["vector"].combine_chunks().flatten().to_numpy()).reshape(table.num_rows, -1)


def _search(blocks: DataFrame, n_blocks: int, asked: DataFrame, n_groups: int, same: bool, k: int, window: Callable[[int], tuple[float, float]], path: str) -> DataFrame:
    """anchor_id, slot, rank, vec_id, score: the best k vectors in the window of each of an anchor's ``scores``."""

    def search(own: pa.Table, visitors: pa.Table) -> pa.Table:
        rows: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        if own.num_rows and visitors.num_rows:
            columns = Columns(own["vec_id"].to_numpy(), own["label"].to_numpy(), _matrix(own))
            others = (visitors[c].to_pylist() for c in ("anchor_id", "label", "scores", "reached"))
            for query, anchor, label, scores, reached in zip(_matrix(visitors), *others):
                windows = [window(s) for s in scores]
                windows = [(least if r is None else max(least, r), most) for (least, most), r in zip(windows, reached)]
                rows += [(anchor, slot, *found) for slot, found in enumerate(columns.best(query, label, same, anchor, windows, k))]
        sizes = [len(ids) for _, _, ids, _ in rows]
        numbers = [np.repeat(np.array([r[c] for r in rows], np.int64), sizes) for c in (0, 1)]
        found = [[int(v) for r in rows for v in r[c]] for c in (2, 3)]
        return pa.table([pa.array(c, pa.int64()) for c in (*numbers, *found)], names=["anchor_id", "slot", "vec_id", "score"])

    spark = asked.sparkSession
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    best, begin, step = None, 0, 0
    while begin < n_blocks:
        end = min(n_blocks, begin + ROUND_GROWTH ** (step + 1))
        visitors = asked.withColumn("reached", F.transform("scores", lambda _: F.lit(None).cast("long")))
        if best is not None:
            last = best.where(F.col("rank") == k).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("_last"))
            reached = F.transform("scores", lambda _, slot: F.try_element_at("_last", slot.cast("long")))
            visitors = asked.join(last, "anchor_id", "left").withColumn("reached", reached).drop("_last")
        visitors = visitors.withColumn("block", F.explode(F.sequence(F.lit(begin), F.lit(end - 1))))
        now = blocks.where(F.col("block").between(begin, end - 1)).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
        keys, tasks = ("block", "group", "dims"), 2 * (end - begin) * n_groups
        own, visiting = (t.repartition(tasks, *keys).groupBy(*keys) for t in (now, visitors))
        found = own.cogroup(visiting).applyInArrow(search, "anchor_id long, slot long, vec_id long, score long")
        if best is not None:
            found = found.unionByName(best.drop("rank"))
        found.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).write.parquet(f"{path}/{step}")
        best = spark.read.parquet(f"{path}/{step}")
        begin, step = end, step + 1
    return best


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95, scale: float = 256.0
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, embedding and label (a whole number).  Components
    become whole numbers, ``floor(scale * x)``, and the score of two vectors is
    their inner product.  An anchor's positives are its best others of the same
    label.  For each, the negatives are the best vectors of another label that
    score from ``least_percent`` to ``most_percent`` of the positive's score.
    Ties go to the smaller vec_id.

    Rows without an id, label or vector, and vectors that are empty or hold a
    null or non-finite component take no part; of rows that repeat an id one
    counts, and vectors only meet others of their length.  Anchors without
    positives or negatives are not in the result, nor is anything for an empty
    table.  A score that does not fit a long fails the search.
    """
    spark = vectors.sparkSession
    path = new_work_path(spark, "hard_negatives")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite
    # Rounded down in the tasks: Spark would make longs of them, which large components do not fit.
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    kept = vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled.alias("vector"))
    kept = kept.groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("_v")).select("vec_id", "_v.label", "_v.vector")
    n = vectors.count()
    n_blocks = max(1, -(-n // BLOCK_VECTORS), min(SOME_BLOCKS, n // SOME_VECTORS))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    kept.withColumn("block", block).withColumn("dims", F.size("vector")).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")

    anchors = spark.read.parquet(f"{path}/blocks").where(is_anchor)  # a table of its own, as both meet in one task
    n_groups = max(1, -(-anchors.count() // GROUP_ANCHORS))
    group = F.pmod(F.xxhash64("vec_id", F.lit("group")), F.lit(n_groups)).cast("int")
    anchors = anchors.select(F.col("vec_id").alias("anchor_id"), "label", "vector", "dims", group.alias("group"))

    asked = anchors.withColumn("scores", F.array(F.lit(0).cast("long")))
    near = _search(blocks, n_blocks, asked, n_groups, True, positives, lambda _: ANY_SCORE, f"{path}/positives")

    def window(score: int) -> tuple[int, int]:
        return -(-score * least_percent // 100), score * most_percent // 100

    scores = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).getField("score").alias("scores"))
    far = _search(blocks, n_blocks, anchors.join(scores, "anchor_id"), n_groups, False, negatives, window, f"{path}/negatives")
    pairs = near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return pairs.join(far, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

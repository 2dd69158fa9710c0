"""Mix sources to target weights, block by block.

The texts of each source are strung together and cut into blocks of a fixed
number of words.  Output shards draw how many blocks they take from each source
from a multinomial distribution (whole expected counts first, the remainder by
chance, which keeps the totals near their targets).  A source's slots are
numbered through all shards, and a pseudorandom permutation of the source's
blocks, one for each pass over it, turns slot numbers into block numbers.
Slots and blocks then meet in a join, so no shard waits for another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.session import new_work_path

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words, and how often a source may be passed over.
TOTAL_SHARE = 1.5
PASSES = 2
BLOCK_WORDS = 128
#: Blocks of an output shard.
SHARD_BLOCKS = 4096
#: Shards whose places one task makes, about.
TASK_SHARDS = 16
#: Parts of a source whose running word counts are taken side by side.
PARTS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, passes: int = PASSES) -> DataFrame:
    """source, source_size, target: the words each source should give.

    ``sizes`` has one row (source, source_size) per source.  In code-point
    order, null last, the sources get the weights in turn and share
    ``total_share`` of all words; none gives more than ``passes`` times its
    size, and what is above that goes to the others by weight.
    """
    # One row per source: the windows below see as many rows as the mix has sources.
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(passes))
    weighed = sizes.withColumn("weight", weight).withColumn("_full", full)
    # Sources fill up in the order of size by weight; the level is set by the first that does not.
    filling = Window.orderBy(F.col("_full") / F.col("weight"), F.col("source").isNull(), "source")
    earlier, later = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) * F.lit(total_share) - F.coalesce(F.sum("_full").over(earlier), F.lit(0.0))
    levels = weighed.withColumn("_level", left / F.sum("weight").over(later))
    level = F.max(F.when(F.col("_level") * F.col("weight") <= F.col("_full"), F.col("_level"))).over(everything)
    target = F.least(F.col("_full"), F.coalesce(level * F.col("weight"), F.col("_full")))
    return levels.select("source", "source_size", target.alias("target"))


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Positions of ``index`` (0 to n - 1) in a pseudorandom order of n things."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    rounds = np.random.default_rng(key).integers(1, 1 << 62, 4, dtype=np.uint64)
    out = index.astype(np.uint64)
    walking = np.ones(len(out), dtype=bool)
    while walking.any():  # results beyond n go round again, which keeps the order one to one
        left, right = out[walking] >> half, out[walking] & low
        for k in rounds:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(17) & low)
        out[walking] = left << half | right
        walking[walking] = out[walking] >= n
    return out.astype(np.int64)


def _slots(sources: pd.DataFrame, spark, seed: int, shard_blocks: int, passes: int) -> DataFrame:
    """shard, slot, source_no, pass, block: what each place of the output takes."""
    expected = (sources.target / sources.source_size.clip(lower=1) * sources.n_blocks).to_numpy(dtype=float)
    total = int(np.ceil(expected.sum() - 1e-9))
    share = expected / expected.sum() if total else expected
    numbers, n_blocks = sources.source_no.tolist(), sources.n_blocks.tolist()
    n_shards = -(-total // shard_blocks)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"].tolist():
                size = min(shard_blocks, total - shard * shard_blocks)
                whole = np.floor(size * share + 1e-9).astype(np.int64)
                rest = size * share - whole
                counts = whole
                if size > whole.sum():
                    chance = np.clip(rest, 0, None)
                    counts = whole + np.random.default_rng([seed, shard]).multinomial(size - whole.sum(), chance / chance.sum())
                yield pd.DataFrame({"shard": shard, "source_no": numbers, "n": counts, "slot": np.cumsum(counts) - counts})

    counts = spark.range(n_shards).mapInPandas(draw, "shard long, source_no int, n long, slot long")
    before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("taken", F.coalesce(F.sum("n").over(before), F.lit(0)))
    blocks_of = dict(zip(numbers, n_blocks))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                n = blocks_of[row.source_no]
                slot = np.arange(row.taken, min(row.taken + row.n, passes * n))  # a place beyond the last pass stays empty
                for turn in np.unique(slot // max(n, 1)).tolist():
                    own = slot[slot // n == turn]
                    block = permute(own % n, n, hash((seed, row.source_no, turn)) & 0x7FFFFFFF)
                    yield pd.DataFrame({"shard": row.shard, "slot": own - row.taken + row.slot, "source_no": row.source_no, "pass": turn, "block": block})

    # A stated number of tasks, as the few rows of counts would else end up in one.
    tasks = max(1, -(-n_shards // TASK_SHARDS))
    return counts.where("n > 0").repartition(tasks, "shard", "source_no").mapInPandas(place, "shard long, slot long, source_no int, pass int, block long")


class Mix:
    """The mix of a table: ``documents`` (doc_id, source, size, source_size, target) and ``pieces``.

    A piece (shard, slot, pass, doc_id, first_word, n_words) is the part of a
    document that lies in the block taken at that place.
    """

    def __init__(self, documents: DataFrame, pieces: DataFrame):
        self.documents, self.pieces = documents, pieces

    def words_taken(self) -> DataFrame:
        """doc_id, size, source_size, target and ``taken``, the words the mix takes, repeats counted."""
        taken = self.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(taken, "doc_id", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    passes: int = PASSES,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 7,
) -> Mix:
    """Mix the documents (doc_id, text, source) so that sources give their target words.

    A null text has no words, and documents without words take no part.  A
    null source is a source.  Documents are known by doc_id: rows that repeat
    one count once, and a null id is an id.  The same table gives the same mix
    however it is partitioned; an empty table gives an empty mix.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id").agg(F.min(F.struct("source", "size")).alias("_d"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
    sized.select("doc_id", "_d.source", "_d.size", part.alias("part")).write.parquet(f"{path}/sizes")
    sized = spark.read.parquet(f"{path}/sizes")

    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, passes)
    numbered = targets.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")).cast("int"))
    numbered.withColumn("n_blocks", F.ceil(F.col("source_size") / block_words)).write.parquet(f"{path}/sources")
    sources = spark.read.parquet(f"{path}/sources")

    # Running word counts: parts of each source first, then within each part.
    same = F.col("source").eqNullSafe(F.col("_source"))
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("_n"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("_source"), F.col("part").alias("_part"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("source", "part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(parts, same & (F.col("part") == F.col("_part")))
        .drop("_source")
        .join(sources.select(F.col("source").alias("_source"), "source_no"), same)
        .select("doc_id", "source_no", "size", (F.col("_before") + F.col("_within")).alias("start"))
        .where("size > 0")
    )
    covers = F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))
    first = F.greatest("start", F.col("block") * block_words)
    last = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    held = placed.withColumn("block", F.explode(covers)).select("source_no", "block", "doc_id", (first - F.col("start")).alias("first_word"), (last - first).alias("n_words"))

    # One row per source: the weights of a mix are set source by source.
    chosen = _slots(sources.orderBy("source_no").select("source_no", "source_size", "target", "n_blocks").toPandas(), spark, seed, shard_blocks, passes)
    # Slots are many more than the shards they are made from, which a size estimate would go by.
    pieces = chosen.hint("merge").join(held, ["source_no", "block"]).select("shard", "slot", "pass", "doc_id", "first_word", "n_words")
    documents = sized.join(sources.withColumnRenamed("source", "_source"), same).select("doc_id", "source", "size", "source_size", "target")
    return Mix(documents, pieces)


def _cut(text: str, runs: list[tuple[int, int]], size: int) -> str:
    """The words of the runs (first, end); whole documents keep every character."""
    joined: list[list[int]] = []
    for a, b in sorted(runs):
        if joined and joined[-1][1] == a:
            joined[-1][1] = b
        else:
            joined.append([a, b])
    if joined == [[0, size]]:
        return text
    words = [m.span() for m in re.finditer(WORD, text)]
    return "\n".join(text[words[a][0] : words[b - 1][1]] for a, b in joined)


def mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """The mix as documents: for each pass, a document's text as far as that pass takes it.

    Returns the columns of ``docs`` (``n_chars``, where there is one, counts
    the new text).  A document taken in two passes is there twice.
    """
    runs = F.collect_list(F.struct(F.col("first_word").alias("a"), (F.col("first_word") + F.col("n_words")).alias("b")))
    taken = mix.pieces.groupBy(F.col("doc_id").alias("_id"), F.col("pass").alias("_pass")).agg(runs.alias("_runs"), F.sum("n_words").alias("_n"))
    sizes = mix.documents.select(F.col("doc_id").alias("_doc"), F.col("size").alias("_size"))
    taken = taken.join(sizes, F.col("_id").eqNullSafe(F.col("_doc"))).drop("_doc")
    packed = docs.select(F.struct("*").alias("doc"))  # so that no column's name can clash
    joined = packed.join(taken, F.col("doc.doc_id").eqNullSafe(F.col("_id"))).dropDuplicates(["_id", "_pass"])
    schema, columns = docs.schema, docs.columns

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = dict(zip(columns, batch.column("doc").flatten()))
            texts = old["text"].to_pylist()
            for i, (size, n) in enumerate(zip(batch.column("_size").to_pylist(), batch.column("_n").to_pylist())):
                if n != size:
                    texts[i] = _cut(texts[i], [(r["a"], r["b"]) for r in batch.column("_runs")[i].as_py()], size)
            new = old | {"text": pa.array(texts, old["text"].type)}
            if "n_chars" in columns:
                new["n_chars"] = pa.array([len(t) for t in texts]).cast(old["n_chars"].type)
            yield pa.RecordBatch.from_arrays([new[c] for c in columns], names=columns)

    return joined.mapInArrow(write, schema)

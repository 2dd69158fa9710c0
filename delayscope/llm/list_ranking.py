"""Sums along linked lists of any length, taken side by side.

Links that are not neighbours are taken out of their lists at the same time,
their values going to the links before them.  Each round takes out about a
third.  Once few links are left, one task adds them up; then the rounds are
undone, each link getting its sum from the one that came after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Links that one task adds up.
FEW_LINKS = 1 << 17


def _taken_out(step: int) -> Column:
    """Links between two others whose hashes in this round are larger."""
    own, before, after = (F.xxhash64(c, F.lit(step)) for c in ("id", "before", "after"))
    return F.col("before").isNotNull() & F.col("after").isNotNull() & (own < before) & (own < after)


def _add_up(rest: DataFrame, values: list[str]) -> DataFrame:
    """id and sums to the end of the list, within one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema)
        if not table.num_rows:
            return
        ids = table["id"].to_numpy()
        order = np.argsort(ids)
        after = table["after"].fill_null(-1).to_numpy()
        n = len(ids)
        at = np.where(after < 0, n, order[np.minimum(np.searchsorted(ids, after, sorter=order), n - 1)])
        at = np.append(at, n)  # the place after the end, which adds nothing
        sums = [np.append(table[v].to_numpy(), 0) for v in values]
        while (at < n).any():
            sums = [s + s[at] for s in sums]
            at = at[at]
        yield pa.RecordBatch.from_arrays([pa.array(ids), *(pa.array(s[:-1]) for s in sums)], names=["id", *values])

    columns = rest.select("id", "after", *values)
    schema = pa.schema([(c, pa.int64()) for c in columns.columns])
    return columns.repartition(1).mapInArrow(run, ", ".join(f"{c} long" for c in ("id", *values)))


def sums_to_end(links: DataFrame, values: list[str], path: str, few_links: int = FEW_LINKS) -> DataFrame:
    """id and, for each of ``values``, the sum from that link to the end of its list.

    ``links`` has id, ``after`` (the next link's id; null at the end of a list)
    and the values, all longs without nulls; ids are not negative and appear
    once.  Intermediate tables are written below ``path``.
    """
    spark = links.sparkSession
    nothing = F.lit(None).cast("long")
    before = links.where("after IS NOT NULL").select(F.col("after").alias("id"), F.col("id").alias("before"), nothing.alias("after"), *(F.lit(0).cast("long").alias(v) for v in values))
    whole = links.select("id", nothing.alias("before"), "after", *values).unionByName(before)
    whole.groupBy("id").agg(F.max("before").alias("before"), F.max("after").alias("after"), *(F.sum(v).alias(v) for v in values)).write.parquet(f"{path}/links0")
    step = 0
    while True:
        now = spark.read.parquet(f"{path}/links{step}")
        if now.count() <= few_links or now.where(_taken_out(step)).isEmpty():
            break
        out = now.where(_taken_out(step))
        zeros = [F.lit(0).cast("long").alias(v) for v in values]
        changes = now.where(F.coalesce(~_taken_out(step), F.lit(True))).select("id", "before", "after", nothing.alias("new_before"), nothing.alias("new_after"), *values)
        changes = changes.unionByName(out.select(F.col("before").alias("id"), nothing.alias("before"), nothing.alias("after"), nothing.alias("new_before"), F.col("after").alias("new_after"), *values))
        changes = changes.unionByName(out.select(F.col("after").alias("id"), nothing.alias("before"), nothing.alias("after"), F.col("before").alias("new_before"), nothing.alias("new_after"), *zeros))
        sides = [F.coalesce(F.max(f"new_{side}"), F.max(side)).alias(side) for side in ("before", "after")]
        step += 1
        changes.groupBy("id").agg(*sides, *(F.sum(v).alias(v) for v in values)).write.parquet(f"{path}/links{step}")
    _add_up(now, values).write.parquet(f"{path}/sums{step}")
    sums = spark.read.parquet(f"{path}/sums{step}")
    while step:
        step -= 1
        out = spark.read.parquet(f"{path}/links{step}").where(_taken_out(step)).select("id", "after", *values)
        rest = sums.select(F.col("id").alias("after"), *(F.col(v).alias(f"rest_{v}") for v in values))
        sums.unionByName(out.join(rest, "after").select("id", *((F.col(v) + F.col(f"rest_{v}")).alias(v) for v in values))).write.parquet(f"{path}/sums{step}")
        sums = spark.read.parquet(f"{path}/sums{step}")
    return sums

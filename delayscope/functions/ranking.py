"""Ranks and top-k lists without funnelling a table through one task.

``top_k`` is a bounded report: Spark keeps the best ``k`` rows per partition
(``TakeOrderedAndProject``) and numbers only those ``k`` rows.

``with_rank`` numbers every row of a table in a total order.  An unpartitioned
window would move the whole table into one task, so instead the table is
range-partitioned on the ordering, each partition numbers its own rows, and
each partition adds the row count of the partitions before it.  Only one row
per partition (the counts) is gathered, which is bounded by the partition
count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayscope.session import new_work_path


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``rank_col``."""
    best = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so one partition is a proven bound.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row numbered 1..n in ``order`` (ties must be broken by ``order``).

    The divided rows are written to the shared checkpoint folder on each call,
    so the counts and the rows come from the same division, and a later call
    sees what its tables hold then.
    """
    path = new_work_path(df.sparkSession, "ranked")
    df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    tagged = df.sparkSession.read.parquet(path)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: bounded by the partition count, not the data.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + local).cast("int"))
        .drop("_part", "_offset")
    )

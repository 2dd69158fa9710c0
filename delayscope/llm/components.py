"""Connected components of a table of links, by alternating star contractions.

Each round replaces the links by stars around smaller ids: every node hands its
larger neighbours to the smallest node it knows, then its smaller ones.  The
links never grow in number, and the rounds end when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.session import new_work_path


def _star(links: DataFrame) -> DataFrame:
    """Link each node u of (u, v), and all its v, to the smallest of them."""
    least = links.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    joined = links.join(least, "u")
    own = least.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionAll(own).where("a <> b").distinct()


def _round(links: DataFrame) -> DataFrame:
    """One round over links (a, b) with a > b."""
    both = links.selectExpr("a AS u", "b AS v").unionAll(links.selectExpr("b AS u", "a AS v"))
    least = both.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    larger = both.where("v > u").join(least, "u").selectExpr("v AS a", "m AS b").distinct()
    return _star(larger.selectExpr("a AS u", "b AS v"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links; component is the smallest node it is connected to.

    ``links`` has two columns of integers, in any order and with repeats;
    links with a null end or between a node and itself say nothing.
    """
    spark = links.sparkSession
    one, two = links.columns
    path = new_work_path(spark, "components")
    greater, smaller = F.greatest(one, two).alias("a"), F.least(one, two).alias("b")
    links.where(F.col(one).isNotNull() & F.col(two).isNotNull() & (F.col(one) != F.col(two))).select(greater, smaller).distinct().write.parquet(f"{path}/0")
    step, before = 0, None
    while True:
        now = spark.read.parquet(f"{path}/{step}")
        # A count and a sum of hashes tell whether the set of links is the same as before.
        mark = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if mark == before or not mark[0]:
            return now.selectExpr("a AS node", "b AS component").unionAll(now.selectExpr("b AS node", "b AS component").distinct())
        before, step = mark, step + 1
        _round(now).write.parquet(f"{path}/{step}")

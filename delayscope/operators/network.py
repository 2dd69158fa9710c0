"""The stop network: stops linked by consecutive calls of a trip.

Both jobs iterate joins and aggregations until nothing changes.  Each
round's result is checkpointed to the shared checkpoint folder, which cuts
the growing lineage and lets a lost executor's work be re-read, not redone.
The per-round convergence test is one count over a stop-sized table.

The graph is the timetable's network (distinct stops and distinct links),
so its size does not grow with the number of service days or repeated rows.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.session import checkpoint_root


def _calls(stop_times: DataFrame) -> DataFrame:
    """Distinct (trip, sequence, stop) calls; exact copies add nothing."""
    return stop_times.select("trip_id", "stop_sequence", "stop_id").distinct()


def stop_links(stop_times: DataFrame) -> DataFrame:
    """Undirected links (src, dst) between consecutive distinct stops of trips.

    The window runs per trip, whose size is bounded by its distinct calls.
    """
    w = Window.partitionBy("trip_id").orderBy("stop_sequence")
    pairs = _calls(stop_times).withColumn("_next", F.lead("stop_id").over(w))
    forward = pairs.where(F.col("_next").isNotNull() & (F.col("_next") != F.col("stop_id"))).select(
        F.col("stop_id").alias("src"), F.col("_next").alias("dst")
    )
    return forward.unionByName(forward.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def stop_network_components(stop_times: DataFrame) -> DataFrame:
    """Every stop with its component (smallest stop_id) and component size.

    Min-label propagation with pointer jumping: each round a stop takes the
    smallest label among itself and its neighbours, then the label of its
    label.  Labels only decrease and stay inside the component, so the fixed
    point labels every component with its smallest member.
    """
    spark = stop_times.sparkSession
    checkpoint_root(spark)
    links = stop_links(stop_times).persist(StorageLevel.MEMORY_AND_DISK)
    labels = stop_times.select(F.col("stop_id").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        offered = links.join(labels, links.src == labels.node).select(F.col("dst").alias("node"), "label")
        best = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        hop = best.select(F.col("node").alias("_via"), F.col("label").alias("_via_label"))
        jumped = best.join(hop, best.label == hop._via, "left").select(
            "node", F.least("label", F.coalesce("_via_label", "label")).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node").where(F.col("label") != F.col("_old")).count()
        labels = jumped
        if changed == 0:
            break
    links.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("stop_id"), F.col("label").alias("component_id"), "component_size"
    )


def stop_reachability(stop_times: DataFrame, source: str) -> DataFrame:
    """Fewest boardings from ``source`` to every reachable stop.

    Round ``k`` boards every trip at its earliest call at a stop first reached
    in round ``k - 1`` and reaches all its later calls.  Boarding at stops
    reached earlier was already explored in earlier rounds, so only the
    newest stops need boarding.
    """
    spark = stop_times.sparkSession
    checkpoint_root(spark)
    calls = _calls(stop_times).persist(StorageLevel.MEMORY_AND_DISK)
    reached = spark.createDataFrame([(source, 0)], "stop_id string, min_boardings int").checkpoint()
    frontier = reached.select("stop_id")
    for k in count(1):
        boards = calls.join(frontier, "stop_id").groupBy("trip_id").agg(F.min("stop_sequence").alias("_board"))
        later = calls.join(boards, "trip_id").where(F.col("stop_sequence") > F.col("_board")).select("stop_id").distinct()
        frontier = later.join(reached, "stop_id", "left_anti").checkpoint()
        if frontier.count() == 0:
            break
        reached = reached.unionByName(frontier.withColumn("min_boardings", F.lit(k))).checkpoint()
    calls.unpersist()
    return reached

"""Journeys of the timetable: what changed between two dates, and how far one gets.

A trip's calls are the distinct rows of ``stop_times``; repeated rows count once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayscope.functions.service_time import service_seconds
from delayscope.operators.calendar import running_service_dates
from delayscope.session import checkpoint_root


def _clock_text(name: str) -> Column:
    """The time's text, with one-digit hours written as two digits."""
    return F.regexp_replace(name, r"^(\d:\d\d:\d\d)$", "0$1")


def timetable_change_report(
    calendar: DataFrame, calendar_dates: DataFrame, trips: DataFrame, stop_times: DataFrame, before: str, after: str
) -> DataFrame:
    """Per route, journeys kept, dropped and added between two dates.

    Two trips make the same journey when route, stops and times agree; trip ids
    and sequence numbers do not matter.  Only trips that run on either date are
    read into journeys, and each journey is reduced to a digest of its calls.
    """
    running = running_service_dates(calendar, calendar_dates, before, before).withColumn("_side", F.lit("before")).unionByName(
        running_service_dates(calendar, calendar_dates, after, after).withColumn("_side", F.lit("after"))
    )
    on = running.groupBy("service_id").agg(
        F.count_if(F.col("_side") == "before").alias("_before"), F.count_if(F.col("_side") == "after").alias("_after")
    )
    dated = trips.select("trip_id", "route_id", "service_id").join(on, "service_id").select("trip_id", "route_id", "_before", "_after")
    call = F.struct(
        "stop_sequence", "stop_id", _clock_text("arrival_time").alias("arrival"), _clock_text("departure_time").alias("departure")
    )
    calls = stop_times.join(dated.select("trip_id"), "trip_id", "left_semi").groupBy("trip_id").agg(
        F.sort_array(F.collect_set(call)).alias("_calls")
    )
    digest = F.sha2(F.to_json(F.transform("_calls", lambda c: c.dropFields("stop_sequence"))), 256)
    journeys = (
        dated.join(calls.select("trip_id", digest.alias("_journey")), "trip_id")
        .groupBy("route_id", "_journey")
        .agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    )
    return (
        journeys.groupBy("route_id")
        .agg(F.sum("_before").alias("n_before"), F.sum("_after").alias("n_after"), F.sum(F.least("_before", "_after")).alias("n_kept"))
        .withColumn("n_dropped", F.col("n_before") - F.col("n_kept"))
        .withColumn("n_added", F.col("n_after") - F.col("n_kept"))
    )


def earliest_arrivals(
    calendar: DataFrame, calendar_dates: DataFrame, trips: DataFrame, stop_times: DataFrame, source: str, date: str, start: str
) -> DataFrame:
    """Earliest possible arrival at every stop reachable from ``source``.

    Each round boards trips at the stops whose arrival the round before
    improved, and rides them on; it ends when no stop improves.  The day's
    calls are spread by trip once, so that a round moves only stop-sized data.
    Changing takes no time and nobody walks between stops.
    """
    spark = stop_times.sparkSession
    checkpoint_root(spark)
    today = running_service_dates(calendar, calendar_dates, date, date)
    running_trips = trips.join(today, "service_id", "left_semi").select("trip_id")
    calls = (
        stop_times.join(running_trips, "trip_id", "left_semi")
        .select(
            "trip_id", "stop_sequence", "stop_id",
            F.when(~F.col("pickup_type").eqNullSafe(1), service_seconds("departure_time")).alias("_departs"),
            F.when(~F.col("drop_off_type").eqNullSafe(1), service_seconds("arrival_time")).alias("_arrives"),
        )
        .distinct()
        .repartition("trip_id")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    earlier = Window.partitionBy("trip_id").orderBy("stop_sequence").rowsBetween(Window.unboundedPreceding, -1)
    reached = spark.range(1).select(
        F.lit(source).alias("stop_id"), service_seconds(F.lit(start)).alias("arrival_sec")
    ).checkpoint()
    improved = reached
    while not improved.isEmpty():
        boarded = F.when(F.col("_departs") >= F.col("arrival_sec"), F.col("_departs"))
        rides = calls.join(improved, "stop_id", "left").select("stop_id", "_arrives", F.min(boarded).over(earlier).alias("_boarded"))
        arrivals = rides.where(F.col("_arrives") >= F.col("_boarded")).groupBy("stop_id").agg(F.min("_arrives").alias("_new"))
        known = reached.withColumnRenamed("arrival_sec", "_known")
        improved = (
            arrivals.join(known, "stop_id", "left")
            .where(F.col("_known").isNull() | (F.col("_new") < F.col("_known")))
            .select("stop_id", F.col("_new").alias("arrival_sec"))
            .checkpoint()
        )
        reached = reached.unionByName(improved).groupBy("stop_id").agg(F.min("arrival_sec").alias("arrival_sec")).checkpoint()
    calls.unpersist()
    return reached

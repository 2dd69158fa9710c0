"""Timetable KPIs: network size, trips per route, arrivals per stop, headways.

Headways are the minutes between consecutive scheduled arrivals of the same
route at the same stop.  Calendars and direction are ignored, so all trips of
a route pool (a route's weekday and weekend trips interleave).

Headways are computed without sorting a (route, stop) group in one task.  The
calls are first reduced to their distinct arrival seconds per (route, stop)
with a count ("ticks"); the number of distinct seconds of a group is bounded by
the length of the service day, whatever the number of calls.  The previous
second comes from a window over the ticks.  A tick holding ``c`` calls yields
``c - 1`` zero headways and one headway to the previous tick, so per-route and
per-(route, stop) statistics are computed from the ticks alone, with the
median taken by Spark's frequency-weighted exact ``percentile``.  Row-level
headways join each call back to its tick.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.functions.ranking import top_k
from delayscope.functions.service_time import service_hour, service_seconds


def network_counts(routes: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Row counts of routes, trips and stops as (metric, value)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("metric"), "value")
        for name, df in (("routes", routes), ("trips", trips), ("stops", stops))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def route_schedule_kpis(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct trips per route, with names and mode; routes without trips drop."""
    counts = trips.groupBy("route_id").agg(F.count_distinct("trip_id").alias("n_trips"))
    return routes.select("route_id", "route_short_name", "route_long_name", "route_type").join(
        counts, "route_id"
    )


def top_routes(routes: DataFrame, trips: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest routes by trips, ties by route_id."""
    ranked = top_k(route_schedule_kpis(routes, trips), n, [F.desc("n_trips"), F.asc("route_id")])
    return ranked.select("rank", "route_id", "route_short_name", "route_long_name", "n_trips")


def stop_activity(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Scheduled calls per known stop, with name and coordinates.

    Calls are counted per stop before the join, so the hub stop is one partial
    count per task rather than a hot join key.
    """
    counts = stop_times.groupBy("stop_id").agg(F.count(F.lit(1)).alias("n_arrivals"))
    return stops.select("stop_id", "stop_name", "stop_lat", "stop_lon").join(counts, "stop_id")


def top_stops(stops: DataFrame, stop_times: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest stops by scheduled arrivals, ties by stop_id."""
    ranked = top_k(stop_activity(stops, stop_times), n, [F.desc("n_arrivals"), F.asc("stop_id")])
    return ranked.select("rank", "stop_id", "stop_name", "n_arrivals")


def service_time_columns(stop_times: DataFrame) -> DataFrame:
    """Every call with its arrival seconds and (unwrapped) service hour."""
    return stop_times.select(
        "trip_id",
        "stop_id",
        "stop_sequence",
        "arrival_time",
        service_seconds("arrival_time").alias("arrival_sec"),
        service_hour("arrival_time").alias("hour"),
    )


def _timed_calls(stop_times: DataFrame, trips: DataFrame, strict: bool = False) -> DataFrame:
    """Calls of known trips with parseable arrival times; ``_copies`` is 1 for each row."""
    return (
        stop_times.select("trip_id", "stop_id", "arrival_time", F.lit(1).alias("_copies"))
        .join(trips.select("trip_id", "route_id"), "trip_id")
        .withColumn("arrival_sec", service_seconds("arrival_time", strict))
        .where(F.col("arrival_sec").isNotNull())
    )


def _ticks(calls: DataFrame, group: list[str], sec: str, first_of: list[str]) -> DataFrame:
    """Distinct seconds per group with call count, first call and previous second."""
    ticks = calls.groupBy(*group, sec).agg(
        F.sum("_copies").alias("_calls"),
        F.min(F.struct(*first_of)).alias("_first"),
    )
    w = Window.partitionBy(*group).orderBy(sec)
    return ticks.withColumn("_prev_sec", F.lag(sec).over(w))


def _tick_headways(ticks: DataFrame, group: list[str], sec: str) -> DataFrame:
    """Headways of each tick in seconds, as (value, frequency) pairs."""
    pairs = F.array(
        F.struct((F.col(sec) - F.col("_prev_sec")).alias("v"), F.when(F.col("_prev_sec").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("f")),
        F.struct(F.lit(0).cast("long").alias("v"), (F.col("_calls") - 1).cast("long").alias("f")),
    )
    return (
        ticks.select(*group, F.inline(pairs))
        .where(F.col("f") > 0)
    )


def headways(stop_times: DataFrame, trips: DataFrame, strict: bool = False) -> DataFrame:
    """Minutes since the previous arrival of the same route at the same stop.

    Order within (route, stop) is arrival seconds, then trip_id (then the
    time's text, so that differently written equal times order the same way
    on every run).  The first call of each group has no headway and is
    absent; equal times give 0.  Calls with unparseable times are left out,
    or fail the query with ``strict``.
    """
    # Exact copies are counted, and told apart only when they are written out again.
    group = ["route_id", "stop_id"]
    calls = (
        _timed_calls(stop_times, trips, strict)
        .groupBy(*group, "arrival_sec", "trip_id", "arrival_time")
        .agg(F.sum("_copies").alias("_copies"))
    )
    ticks = _ticks(calls, group, "arrival_sec", ["trip_id", "arrival_time"]).select(
        *group, "arrival_sec", "_first", "_prev_sec"
    )
    joined = calls.join(ticks, [*group, "arrival_sec"]).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    is_first = (F.struct("trip_id", "arrival_time") == F.col("_first")) & (F.col("_copy") == 1)
    headway = F.when(is_first, (F.col("arrival_sec") - F.col("_prev_sec")) / 60.0).otherwise(F.lit(0.0))
    return joined.where(~is_first | F.col("_prev_sec").isNotNull()).select(
        "stop_id", "trip_id", "arrival_time", "route_id", "arrival_sec", headway.alias("headway_min")
    )


def headway_stats(stop_times: DataFrame, trips: DataFrame, strict: bool = False) -> DataFrame:
    """Headway count, mean, median, min and max per route, all stops pooled."""
    calls = _timed_calls(stop_times, trips, strict).select("route_id", "stop_id", "arrival_sec", "trip_id", "_copies")
    ticks = _ticks(calls, ["route_id", "stop_id"], "arrival_sec", ["trip_id"])
    pairs = _tick_headways(ticks, ["route_id"], "arrival_sec")
    v, f = F.col("v"), F.col("f")
    return pairs.groupBy("route_id").agg(
        F.sum(f).alias("n_headways"),
        (F.sum(v * f) / F.sum(f) / 60.0).alias("avg_headway_min"),
        (F.percentile(v, 0.5, f) / 60.0).alias("median_headway_min"),
        (F.min(v) / 60.0).alias("min_headway_min"),
        (F.max(v) / 60.0).alias("max_headway_min"),
    )


def headway_regularity(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean, sample deviation and coefficient of variation per (route, stop).

    Sums of seconds and squared seconds are exact decimals, so the variance is
    formed without cancellation error and divided once at the end.
    """
    calls = _timed_calls(stop_times, trips).select("route_id", "stop_id", "arrival_sec", "trip_id", "_copies")
    group = ["route_id", "stop_id"]
    ticks = _ticks(calls, group, "arrival_sec", ["trip_id"])
    pairs = _tick_headways(ticks, group, "arrival_sec")
    v = F.col("v").cast("decimal(38,0)")
    f = F.col("f").cast("decimal(38,0)")
    sums = pairs.groupBy(*group).agg(
        F.sum("f").alias("n_headways"),
        F.sum(v * f).alias("_sx"),
        F.sum(v * v * f).alias("_sxx"),
    )
    n = F.col("n_headways").cast("decimal(38,0)")
    var_sec = F.try_divide(n * F.col("_sxx") - F.col("_sx") * F.col("_sx"), n * (n - 1)).cast("double")
    avg = (F.col("_sx").cast("double") / F.col("n_headways")) / 60.0
    std = F.when(F.col("n_headways") >= 2, F.sqrt(F.greatest(var_sec, F.lit(0.0))) / 60.0)
    return sums.select(
        *group,
        "n_headways",
        avg.alias("avg_headway_min"),
        std.alias("std_headway_min"),
    ).withColumn(
        "cv",
        F.when(
            F.col("std_headway_min").isNotNull() & (F.col("avg_headway_min") != 0),
            F.col("std_headway_min") / F.col("avg_headway_min"),
        ),
    )


def hourly_service_profile(routes: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Scheduled calls per transport mode and service hour (the timetable's load).

    Calls are counted per (trip, hour) before the trip -> route -> mode
    joins, so the joins see one partial count per trip and hour.
    """
    per_trip = (
        stop_times.select("trip_id", service_hour("arrival_time").alias("hour"))
        .groupBy("trip_id", "hour")
        .agg(F.count(F.lit(1)).alias("_calls"))
    )
    modes = trips.select("trip_id", "route_id").join(routes.select("route_id", "route_type"), "route_id")
    return (
        per_trip.join(modes, "trip_id")
        .groupBy("route_type", "hour")
        .agg(F.sum("_calls").alias("n_calls"), F.count_distinct("trip_id").alias("n_trips"))
    )

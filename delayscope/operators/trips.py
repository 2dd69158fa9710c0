"""Trip-level views of observed delays.

All of them first reduce events to the latest row per (service_date, trip,
stop), so corrections replace earlier values.  After that reduction a
(service_date, trip) group holds at most one event per stop, which bounds
the per-trip windows below by the number of stops.

Observed headways and bunching order arrivals per (service_date, route,
stop).  As with scheduled headways, a hot group is never sorted in one task:
arrivals are reduced to distinct actual seconds with counts first, the
previous second comes from a window over those, and row-level headways join
back to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.functions.service_time import service_seconds
from delayscope.operators.quality import latest_per_key


def _latest_timed(delays: DataFrame) -> DataFrame:
    latest = latest_per_key(delays)
    return latest.withColumn("planned_sec", service_seconds("planned_arrival")).where(
        F.col("delay_min").isNotNull() & F.col("planned_sec").isNotNull()
    )


def trip_delay_progression(delays: DataFrame) -> DataFrame:
    """Each event's delay and its change since the trip's previous observed stop."""
    events = _latest_timed(delays)
    w = Window.partitionBy("service_date", "trip_id").orderBy("planned_sec", "stop_id")
    return events.select(
        "service_date", "trip_id", "stop_id", "planned_sec", "delay_min",
        (F.col("delay_min") - F.lag("delay_min").over(w)).alias("delay_change"),
    )


def trip_delay_summary(delays: DataFrame) -> DataFrame:
    """Per trip and date: stops observed, first, last and largest delay, gain."""
    events = _latest_timed(delays)
    order = F.struct("planned_sec", "stop_id", "delay_min")
    summary = events.groupBy("service_date", "trip_id").agg(
        F.count(F.lit(1)).alias("n_stops"),
        F.min(order).getField("delay_min").alias("first_delay_min"),
        F.max(order).getField("delay_min").alias("last_delay_min"),
        F.max("delay_min").alias("max_delay_min"),
    )
    return summary.withColumn("delay_gain_min", F.col("last_delay_min") - F.col("first_delay_min"))


def _observed_arrivals(delays: DataFrame, trips: DataFrame) -> DataFrame:
    latest = latest_per_key(delays).drop("route_id")
    return (
        latest.join(trips.select("trip_id", "route_id"), "trip_id")
        .withColumn("actual_sec", service_seconds("actual_arrival"))
        .where(F.col("actual_sec").isNotNull())
        .select("service_date", "route_id", "stop_id", "trip_id", "actual_sec")
    )


def _arrival_ticks(arrivals: DataFrame) -> DataFrame:
    group = ["service_date", "route_id", "stop_id"]
    ticks = arrivals.groupBy(*group, "actual_sec").agg(
        F.count(F.lit(1)).alias("_calls"), F.min("trip_id").alias("_first_trip")
    )
    w = Window.partitionBy(*group).orderBy("actual_sec")
    return ticks.withColumn("_prev_sec", F.lag("actual_sec").over(w))


def observed_headways(delays: DataFrame, trips: DataFrame) -> DataFrame:
    """Minutes between consecutive actual arrivals per (date, route, stop)."""
    arrivals = _observed_arrivals(delays, trips)
    ticks = _arrival_ticks(arrivals).select("service_date", "route_id", "stop_id", "actual_sec", "_first_trip", "_prev_sec")
    joined = arrivals.join(ticks, ["service_date", "route_id", "stop_id", "actual_sec"])
    first = F.col("trip_id") == F.col("_first_trip")
    headway = F.when(first, (F.col("actual_sec") - F.col("_prev_sec")) / 60.0).otherwise(F.lit(0.0))
    return joined.where(~first | F.col("_prev_sec").isNotNull()).select(
        "service_date", "route_id", "stop_id", "trip_id", "actual_sec", headway.alias("headway_min")
    )


def bunching_counts(delays: DataFrame, trips: DataFrame, threshold_min: float = 2.0) -> DataFrame:
    """Per route, headways shorter than ``threshold_min`` and their share.

    Computed from the arrival ticks alone: a tick of ``c`` arrivals holds
    ``c - 1`` zero headways and one headway to the previous tick.
    """
    ticks = _arrival_ticks(_observed_arrivals(delays, trips))
    gap = (F.col("actual_sec") - F.col("_prev_sec")) / 60.0
    has_prev = F.col("_prev_sec").isNotNull()
    zeros = F.col("_calls") - 1
    zero_bunched = F.lit(0.0) < F.lit(float(threshold_min))
    per_route = ticks.groupBy("route_id").agg(
        F.sum(zeros + F.when(has_prev, 1).otherwise(0)).alias("n_headways"),
        F.sum(F.when(zero_bunched, zeros).otherwise(0) + F.when(has_prev & (gap < threshold_min), 1).otherwise(0)).alias("n_bunched"),
    )
    return per_route.where(F.col("n_headways") > 0).select(
        "route_id", F.col("n_headways").cast("long"), F.col("n_bunched").cast("long"),
        (F.col("n_bunched") / F.col("n_headways")).alias("bunched_share"),
    )


def late_event_report(delays: DataFrame, limit_min: float = 60.0) -> DataFrame:
    """Per service date, events that reached the feed over ``limit_min`` late.

    The reference time is the service date at 00:00 UTC plus the actual
    arrival seconds (planned when actual does not parse).
    """
    seconds = F.coalesce(service_seconds("actual_arrival"), service_seconds("planned_arrival"))
    reference_us = (F.unix_date("service_date").cast("long") * 86400 + seconds) * 1_000_000
    lateness = (F.unix_micros("recorded_at") - reference_us) / 60_000_000.0
    return (
        delays.withColumn("_late_min", lateness)
        .groupBy("service_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("_late_min") > limit_min).alias("n_late"),
            F.max("_late_min").alias("max_lateness_min"),
        )
        .select("service_date", "n_rows", "n_late", (F.col("n_late") / F.col("n_rows")).alias("late_share"), "max_lateness_min")
    )


def route_delay_gain(delays: DataFrame, trips: DataFrame) -> DataFrame:
    """Where delays build up: per route, how much delay trips gain en route.

    Trip summaries (latest row per call, timed, non-null delays) are joined to
    the trip's route; per route: observed trips, their mean first and last
    delay, mean gain (last minus first) and the share of trips that lose time.
    Trips with a single observed stop have no gain and are left out.
    """
    summary = trip_delay_summary(delays).where(F.col("n_stops") >= 2)
    return (
        summary.join(trips.select("trip_id", "route_id"), "trip_id")
        .groupBy("route_id")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.avg("first_delay_min").alias("avg_first_delay_min"),
            F.avg("last_delay_min").alias("avg_last_delay_min"),
            F.avg("delay_gain_min").alias("avg_delay_gain_min"),
            (F.count_if(F.col("delay_gain_min") > 0) / F.count(F.lit(1))).alias("share_trips_losing_time"),
        )
    )


def segment_run_times(delays: DataFrame, trips: DataFrame) -> DataFrame:
    """Planned against observed run time between consecutive observed stops.

    Events are reduced to the latest row per call and date; those with
    parseable planned and actual times are ordered per (service_date, trip)
    by planned seconds, then stop_id.  Each event after the first gives a
    segment (previous stop -> stop) with planned and observed run seconds.
    Per (route of the trip, from_stop_id, to_stop_id): segments, mean planned
    and observed run minutes, and the mean extra minutes (observed minus
    planned).  The per-trip window is bounded by the trip's stops.
    """
    latest = latest_per_key(delays).drop("route_id")
    timed = latest.select(
        "service_date", "trip_id", "stop_id",
        service_seconds("planned_arrival").alias("planned_sec"),
        service_seconds("actual_arrival").alias("actual_sec"),
    ).where(F.col("planned_sec").isNotNull() & F.col("actual_sec").isNotNull())
    w = Window.partitionBy("service_date", "trip_id").orderBy("planned_sec", "stop_id")
    segments = timed.select(
        "trip_id",
        F.lag("stop_id").over(w).alias("from_stop_id"),
        F.col("stop_id").alias("to_stop_id"),
        (F.col("planned_sec") - F.lag("planned_sec").over(w)).alias("_planned"),
        (F.col("actual_sec") - F.lag("actual_sec").over(w)).alias("_actual"),
    ).where(F.col("from_stop_id").isNotNull())
    per_trip_route = trips.select("trip_id", "route_id")
    return (
        segments.join(per_trip_route, "trip_id")
        .groupBy("route_id", "from_stop_id", "to_stop_id")
        .agg(
            F.count(F.lit(1)).alias("n_segments"),
            (F.avg("_planned") / 60.0).alias("avg_planned_min"),
            (F.avg("_actual") / 60.0).alias("avg_observed_min"),
            (F.avg(F.col("_actual") - F.col("_planned")) / 60.0).alias("avg_extra_min"),
        )
    )

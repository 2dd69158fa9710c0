"""Service calendars: which services run on which dates.

A service runs on date ``d`` if ``d`` lies in its calendar validity with its
weekday flag set and no removal exception, or if an exception adds ``d``.
Services known only from exceptions run only on added dates.

The running (service, date) table is bounded by services x days in the
range.  Timetable-sized tables are never expanded by date before they are
reduced: calls are counted per trip and service first, and dated keys are
expanded by exploding each service's (bounded) date list.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKDAY_COLUMNS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
DEFAULT_RANGE = ("2025-11-03", "2025-11-30")


def _dates(spark, start: str, end: str) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))).alias("d")
    )


def running_service_dates(calendar: DataFrame, calendar_dates: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct (service_id, service_date) pairs on which a service runs."""
    lo, hi = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    valid_from = F.greatest(F.to_date("start_date", "yyyyMMdd"), lo)
    valid_to = F.least(F.to_date("end_date", "yyyyMMdd"), hi)
    days = (
        calendar.select("service_id", *WEEKDAY_COLUMNS, valid_from.alias("_s"), valid_to.alias("_e"))
        .where(F.col("_s") <= F.col("_e"))
        .select("service_id", *WEEKDAY_COLUMNS, F.explode(F.sequence("_s", "_e", F.expr("INTERVAL 1 DAY"))).alias("d"))
    )
    iso = (F.dayofweek("d") + 5) % 7 + 1
    flag = F.element_at(F.array(*[F.col(c) for c in WEEKDAY_COLUMNS]), iso.cast("int"))
    regular = days.where(flag == 1).select("service_id", F.col("d").alias("service_date"))
    exceptions = calendar_dates.select(
        "service_id", F.to_date("date", "yyyyMMdd").alias("service_date"), "exception_type"
    ).where((F.col("service_date") >= F.to_date(F.lit(start))) & (F.col("service_date") <= F.to_date(F.lit(end))))
    removed = exceptions.where(F.col("exception_type") == 2).select("service_id", "service_date")
    added = exceptions.where(F.col("exception_type") == 1).select("service_id", "service_date")
    return regular.join(removed, ["service_id", "service_date"], "left_anti").unionByName(added).distinct()


def active_service_days(calendar: DataFrame, calendar_dates: DataFrame, start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1]) -> DataFrame:
    """Days in range each known service runs, with first and last date."""
    services = calendar.select("service_id").unionByName(calendar_dates.select("service_id")).distinct()
    running = running_service_dates(calendar, calendar_dates, start, end)
    days = running.groupBy("service_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.min("service_date").alias("first_date"),
        F.max("service_date").alias("last_date"),
    )
    return services.join(days, "service_id", "left").select(
        "service_id", F.coalesce("n_days", F.lit(0)).cast("int").alias("n_days"), "first_date", "last_date"
    )


def dated_scheduled_calls(
    calendar: DataFrame, calendar_dates: DataFrame, trips: DataFrame, stop_times: DataFrame,
    start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1],
) -> DataFrame:
    """Services, trips and calls scheduled on each date of the range."""
    spark = calendar.sparkSession
    running = running_service_dates(calendar, calendar_dates, start, end)
    calls_per_trip = stop_times.groupBy("trip_id").agg(F.count(F.lit(1)).alias("_calls"))
    per_service = (
        trips.select("trip_id", "service_id")
        .join(calls_per_trip, "trip_id", "left")
        .groupBy("service_id")
        .agg(F.count(F.lit(1)).alias("_trips"), F.coalesce(F.sum("_calls"), F.lit(0)).alias("_calls"))
    )
    per_date = (
        running.join(per_service, "service_id", "left")
        .groupBy("service_date")
        .agg(
            F.count(F.lit(1)).alias("n_services"),
            F.coalesce(F.sum("_trips"), F.lit(0)).alias("n_trips"),
            F.coalesce(F.sum("_calls"), F.lit(0)).alias("n_calls"),
        )
    )
    dates = _dates(spark, start, end).select(F.col("d").alias("service_date"))
    return dates.join(per_date, "service_date", "left").select(
        "service_date",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_services", "n_trips", "n_calls")],
    )


def observation_coverage(
    calendar: DataFrame, calendar_dates: DataFrame, trips: DataFrame, stop_times: DataFrame, delays: DataFrame,
    start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1],
) -> DataFrame:
    """Share of dated scheduled (date, trip, stop) keys with an observed event.

    The dated schedule is never materialised: a distinct (trip, stop) pair
    contributes as many scheduled keys as its trip's service has running
    dates, and an observed key counts when its pair is scheduled and its
    service runs on the date.  Work is linear in the distinct pairs plus the
    events, not in pairs times days.
    """
    running = running_service_dates(calendar, calendar_dates, start, end)
    days = running.groupBy("service_id").agg(F.count(F.lit(1)).alias("_days"))
    pairs = stop_times.select("trip_id", "stop_id").distinct().join(
        trips.select("trip_id", "route_id", "service_id"), "trip_id"
    )
    scheduled = (
        pairs.join(days, "service_id")
        .groupBy("route_id")
        .agg(F.sum("_days").alias("n_scheduled"))
    )
    observed_keys = delays.select("service_date", "trip_id", "stop_id").distinct()
    observed = (
        observed_keys.join(pairs, ["trip_id", "stop_id"])
        .join(running, ["service_id", "service_date"], "left_semi")
        .groupBy("route_id")
        .agg(F.count(F.lit(1)).alias("n_observed"))
    )
    return scheduled.join(observed, "route_id", "left").select(
        "route_id",
        F.col("n_scheduled").cast("long"),
        F.coalesce("n_observed", F.lit(0)).cast("long").alias("n_observed"),
        (F.coalesce("n_observed", F.lit(0)) / F.col("n_scheduled")).alias("coverage"),
    )

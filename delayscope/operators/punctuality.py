"""Punctuality KPIs over delay events.

Every grouping uses the four delay measures of
:mod:`delayscope.functions.measures`.  Groups are formed on the raw events
(partial aggregation on the map side absorbs hot keys such as the hub stop);
dimension attributes such as route names are joined onto the much smaller
aggregated result, never onto the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.measures import (
    delay_measures,
    finish_partials,
    impact,
    measures_per,
    merge_partials,
    partial_measures,
    partials_of,
)
from delayscope.functions.ranking import top_k
from delayscope.functions.service_time import service_hour

ROUTE_NAME_COLUMNS = ("route_short_name", "route_long_name")


def _route_names(routes: DataFrame) -> DataFrame:
    return routes.select("route_id", *ROUTE_NAME_COLUMNS)


def enrich_delays(delays: DataFrame, routes: DataFrame) -> DataFrame:
    """Every event with its route's names and mode; unknown routes give nulls."""
    dims = routes.select("route_id", "route_short_name", "route_long_name", "route_type")
    return delays.join(dims, "route_id", "left").select(*delays.columns, *dims.columns[1:])


def delay_kpis(delays: DataFrame) -> DataFrame:
    """The four measures over all events as one row (0 and nulls when empty)."""
    return delays.agg(*delay_measures())


def delay_summary(delays: DataFrame) -> DataFrame:
    """The four network measures as (metric, value) rows."""
    row = delay_kpis(delays).select(
        F.col("n_events").cast("double").alias("n_delay_events"),
        "avg_delay_min",
        "share_over_5min",
        "share_on_time_or_early",
    )
    return row.unpivot([], row.columns, "metric", "value")


def route_measures(delays: DataFrame, count_name: str = "n_events") -> DataFrame:
    """The four measures per the event's own route_id (null is one group)."""
    return measures_per(delays, "route_id", count_name)


def route_delay_kpis(delays: DataFrame, routes: DataFrame, drop_unnamed: bool = False) -> DataFrame:
    """Measures and impact per reported route, with names; null names keep groups.

    ``drop_unnamed`` keeps only routes with both names (see
    :func:`route_delay_kpis_named`).
    """
    if drop_unnamed:
        return route_delay_kpis_named(delays, routes)
    measured = route_measures(delays)
    return (
        measured.join(_route_names(routes), "route_id", "left")
        .select(
            "route_id",
            *ROUTE_NAME_COLUMNS,
            "n_events",
            "avg_delay_min",
            "share_over_5min",
            "share_on_time_or_early",
        )
        .withColumn("impact_score", impact())
    )


def route_delay_kpis_named(delays: DataFrame, routes: DataFrame) -> DataFrame:
    """As :func:`route_delay_kpis`, but only routes with both names set.

    Routes without a short or a long name are left out with all their events.
    """
    named = _route_names(routes).where(
        F.col("route_short_name").isNotNull() & F.col("route_long_name").isNotNull()
    )
    measured = route_measures(delays.where(F.col("route_id").isNotNull()))
    return (
        measured.join(named, "route_id")
        .select(
            "route_id",
            *ROUTE_NAME_COLUMNS,
            "n_events",
            "avg_delay_min",
            "share_over_5min",
            "share_on_time_or_early",
        )
        .withColumn("impact_score", impact())
    )


def route_delay_kpis_via_trips(delays: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Measures per route found through each event's trip (inner joins).

    Events are aggregated per trip first; the trip -> route join and the
    route regrouping then run on one partial row per trip.
    """
    per_trip = delays.groupBy("trip_id").agg(*partials_of(delays))
    per_route = (
        per_trip.join(trips.select("trip_id", "route_id"), "trip_id")
        .groupBy("route_id")
        .agg(*merge_partials())
    )
    return per_route.join(_route_names(routes), "route_id").select(
        "route_id", *ROUTE_NAME_COLUMNS, *finish_partials(count_name="n_delay_events")
    )


def stop_delay_kpis(delays: DataFrame) -> DataFrame:
    """The four measures per stop_id of the events."""
    return measures_per(delays, "stop_id", "n_delay_events")


def hour_delay_kpis(delays: DataFrame, strict: bool = False) -> DataFrame:
    """Count, mean and severe share per planned service hour (null is a group).

    With ``strict`` an unparseable planned time fails the query instead.
    """
    return measures_per(delays, service_hour("planned_arrival", strict).alias("hour"), with_on_time=False)


def daily_route_delay_kpis(delays: DataFrame) -> DataFrame:
    """The four measures per (service_date, reported route)."""
    return delays.groupBy("service_date", "route_id").agg(*delay_measures())


def route_hour_delay_kpis(delays: DataFrame) -> DataFrame:
    """The four measures per (reported route, planned hour)."""
    return (
        delays.withColumn("hour", service_hour("planned_arrival"))
        .groupBy("route_id", "hour")
        .agg(*delay_measures())
    )


def stop_hour_delay_kpis(delays: DataFrame) -> DataFrame:
    """The four measures per (stop, planned hour)."""
    return (
        delays.withColumn("hour", service_hour("planned_arrival"))
        .groupBy("stop_id", "hour")
        .agg(*delay_measures())
    )


def route_stop_delay_kpis(delays: DataFrame) -> DataFrame:
    """The four measures per (reported route, stop)."""
    return delays.groupBy("route_id", "stop_id").agg(*delay_measures())


def weekday_delay_profile(delays: DataFrame) -> DataFrame:
    """The four measures per (ISO weekday of the service date, planned hour).

    An hour past 23 stays with its service date.
    """
    iso_weekday = ((F.dayofweek("service_date") + 5) % 7 + 1).cast("int")
    return (
        delays.withColumn("weekday", iso_weekday)
        .withColumn("hour", service_hour("planned_arrival"))
        .groupBy("weekday", "hour")
        .agg(*delay_measures())
    )


def route_type_delay_kpis(delays: DataFrame, routes: DataFrame) -> DataFrame:
    """The four measures per transport mode of the reported route."""
    per_route = delays.groupBy("route_id").agg(*partial_measures())
    return (
        per_route.join(routes.select("route_id", "route_type"), "route_id", "left")
        .groupBy("route_type")
        .agg(*merge_partials())
        .select("route_type", *finish_partials())
    )


def delay_kpi_rollup(delays: DataFrame, routes: DataFrame) -> DataFrame:
    """Measures per route, per mode and for the network, in one table.

    ``level`` tells the rows apart, since a null route_type or route_id inside
    a group is an ordinary value.
    """
    per_route = (
        delays.groupBy("route_id")
        .agg(*partial_measures())
        .join(routes.select("route_id", "route_type"), "route_id", "left")
    )
    rolled = per_route.rollup("route_type", "route_id").agg(
        *merge_partials(), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, "route").when(F.col("_gid") == 1, "route_type").otherwise("all")
    )
    return rolled.select(
        level.alias("level"),
        F.when(F.col("_gid") <= 1, F.col("route_type")).alias("route_type"),
        F.when(F.col("_gid") == 0, F.col("route_id")).alias("route_id"),
        *finish_partials(),
    )


def _reason_key(col: str = "reason"):
    """Reason compared regardless of case and surrounding white space."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def reason_delay_kpis(delays: DataFrame) -> DataFrame:
    """Events, total and mean delay per normalised reason, with event shares."""
    grouped = delays.groupBy(_reason_key().alias("reason_key")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.coalesce(F.sum("delay_min"), F.lit(0.0)).alias("total_delay_min"),
        F.avg("delay_min").alias("avg_delay_min"),
    )
    total = grouped.select(F.sum("n_events")).scalar()
    return grouped.withColumn("share_of_events", F.col("n_events") / total)


# The delay reasons a feed reports, in the order the mix table shows them.
DELAY_REASONS = (
    "on_time",
    "vehicle_late",
    "connection_wait",
    "signal_failure",
    "infrastructure_issue",
    "congestion",
    "early_departure",
)


def delay_reason_mix_by_route(delays: DataFrame, reasons: tuple[str, ...] = DELAY_REASONS) -> DataFrame:
    """Share of each normalised reason per reported route; other_share the rest."""
    key = _reason_key()
    n = F.count(F.lit(1))
    shares = [F.try_divide(F.count_if(key == r), n).cast("double").alias(r) for r in reasons]
    known = key.isin(*reasons)
    other = F.try_divide(F.count_if(key.isNull() | ~known), n).cast("double").alias("other_share")
    return delays.groupBy("route_id").agg(n.alias("n_events"), *shares, other)


def _worst(routes_measured: DataFrame, n: int, order) -> DataFrame:
    ranked = top_k(routes_measured, n, order)
    return ranked.select(
        "rank",
        "route_id",
        *ROUTE_NAME_COLUMNS,
        "n_events",
        "avg_delay_min",
        "share_over_5min",
        "share_on_time_or_early",
    )


def worst_routes_by_delay(delays: DataFrame, routes: DataFrame, n: int = 15, min_events: int | None = 50) -> DataFrame:
    """Highest mean delay among routes with at least ``min_events`` events."""
    measured = route_delay_kpis(delays, routes)
    if min_events is not None:
        measured = measured.where(F.col("n_events") >= min_events)
    return _worst(measured, n, [F.col("avg_delay_min").desc_nulls_last(), F.col("route_id").asc_nulls_last()])


def worst_routes_by_share(delays: DataFrame, routes: DataFrame, n: int = 15) -> DataFrame:
    """Highest share of delays over five minutes."""
    measured = route_delay_kpis(delays, routes)
    return _worst(measured, n, [F.col("share_over_5min").desc_nulls_last(), F.col("route_id").asc_nulls_last()])

"""Route priority and stop hotspot scores.

Both scores are weighted sums of max-normalised measures (see
:mod:`delayscope.functions.scoring`).  The timetable side decides which rows
are scored: every route with trips, every stop with scheduled calls.  Delay
measures are left-joined and missing ones become 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.measures import measures_per
from delayscope.functions.ranking import top_k, with_rank
from delayscope.functions.scoring import weighted_sum, with_max_norms
from delayscope.operators.timetable import route_schedule_kpis, stop_activity

ROUTE_WEIGHTS = {"norm_impact": 0.5, "norm_trips": 0.3, "norm_share_over_5": 0.2}
STOP_WEIGHTS = {"norm_impact": 0.7, "norm_arrivals": 0.3}
MEASURES = ("avg_delay_min", "share_over_5min", "share_on_time_or_early")

# Scores are ranked on 12 decimals so that rounding noise in the last bits of
# a mean cannot reorder routes whose scores are equal in exact arithmetic.
RANK_DECIMALS = 12


def route_order():
    return [F.round("priority_score", RANK_DECIMALS).desc(), F.asc("route_id")]


def stop_order():
    return [F.round("hotspot_score", RANK_DECIMALS).desc(), F.asc("stop_id")]


def route_priority_scores(
    routes: DataFrame, trips: DataFrame, delays: DataFrame, weights: dict[str, float] | None = None
) -> DataFrame:
    """Every route with trips, scored by impact, trip volume and severe share."""
    weights = weights or ROUTE_WEIGHTS
    scheduled = route_schedule_kpis(routes, trips)
    measured = measures_per(delays, "route_id")
    scored = (
        scheduled.join(measured, "route_id", "left")
        .fillna(0, subset=["n_events"])
        .fillna(0.0, subset=list(MEASURES))
        .withColumn("impact_score", F.greatest(F.col("avg_delay_min"), F.lit(0.0)) * F.col("n_events"))
    )
    normed = with_max_norms(
        scored, {"impact_score": "norm_impact", "n_trips": "norm_trips", "share_over_5min": "norm_share_over_5"}
    )
    return normed.withColumn("priority_score", weighted_sum(weights))


PRIORITY_COLUMNS = [
    "rank", "route_id", "route_short_name", "route_long_name", "route_type", "n_trips", "n_events",
    "avg_delay_min", "share_over_5min", "share_on_time_or_early", "impact_score", "norm_impact",
    "norm_trips", "norm_share_over_5", "priority_score",
]


def route_priority(routes: DataFrame, trips: DataFrame, delays: DataFrame) -> DataFrame:
    """All scored routes with their rank (priority descending, then route_id)."""
    ranked = with_rank(route_priority_scores(routes, trips, delays), route_order())
    return ranked.select(*PRIORITY_COLUMNS)


def top_priority_routes(routes: DataFrame, trips: DataFrame, delays: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` routes to fix first; normalisation still uses all routes."""
    ranked = top_k(route_priority_scores(routes, trips, delays), n, route_order())
    return ranked.select(
        "rank", "route_id", "route_short_name", "route_long_name", "n_trips", "n_events",
        "avg_delay_min", "share_over_5min", "impact_score", "priority_score",
    )


def stop_hotspot_scores(
    stops: DataFrame, stop_times: DataFrame, delays: DataFrame, weights: dict[str, float] | None = None
) -> DataFrame:
    """Every stop with scheduled calls, scored by delay impact and activity.

    ``impact = n_arrivals * max(mean delay, 0) * max(n_delay_events, 1)``.
    """
    weights = weights or STOP_WEIGHTS
    active = stop_activity(stops, stop_times)
    measured = measures_per(delays, "stop_id", "n_delay_events")
    scored = (
        active.join(measured, "stop_id", "left")
        .fillna(0, subset=["n_delay_events"])
        .fillna(0.0, subset=list(MEASURES))
        .withColumn(
            "impact_score",
            F.col("n_arrivals")
            * F.greatest(F.col("avg_delay_min"), F.lit(0.0))
            * F.greatest(F.col("n_delay_events"), F.lit(1)),
        )
    )
    normed = with_max_norms(scored, {"impact_score": "norm_impact", "n_arrivals": "norm_arrivals"})
    return normed.withColumn("hotspot_score", weighted_sum(weights))


HOTSPOT_COLUMNS = [
    "rank", "stop_id", "stop_name", "stop_lat", "stop_lon", "n_arrivals", "n_delay_events",
    "avg_delay_min", "share_over_5min", "share_on_time_or_early", "impact_score", "norm_impact",
    "norm_arrivals", "hotspot_score",
]


def stop_hotspots(stops: DataFrame, stop_times: DataFrame, delays: DataFrame) -> DataFrame:
    """All scored stops with their rank (hotspot score descending, then stop_id)."""
    ranked = with_rank(stop_hotspot_scores(stops, stop_times, delays), stop_order())
    return ranked.select(*HOTSPOT_COLUMNS)


def top_hotspot_stops(stops: DataFrame, stop_times: DataFrame, delays: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` stops with the highest hotspot score."""
    ranked = top_k(stop_hotspot_scores(stops, stop_times, delays), n, stop_order())
    return ranked.select(
        "rank", "stop_id", "stop_name", "n_arrivals", "n_delay_events", "avg_delay_min",
        "share_over_5min", "impact_score", "hotspot_score",
    )

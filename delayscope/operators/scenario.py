"""What-if: delay minutes saved if the top priority routes improve.

This is arithmetic on KPI tables; nothing is simulated.  A route's baseline
is its impact, ``max(mean, 0) * n_events``.  The improved routes are the top
``top_n`` of all scheduled routes by priority score (a route without events
can take a slot).  Their mean is multiplied by ``1 - factor`` when positive.
The improved set is at most ``top_n`` ids, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.ranking import top_k
from delayscope.operators.punctuality import route_delay_kpis
from delayscope.operators.scoring import route_order, route_priority_scores


def _improved_routes(routes: DataFrame, trips: DataFrame, delays: DataFrame, top_n: int) -> DataFrame:
    scored = route_priority_scores(routes, trips, delays)
    return top_k(scored, top_n, route_order(), "priority_rank").select("route_id", "priority_rank")


def _scenario_columns(factor: float, improved: F.Column):
    mean = F.col("avg_delay_min")
    scenario_mean = F.when(improved & (mean > 0), mean * F.lit(1.0 - factor)).otherwise(mean)
    scenario_total = F.when(scenario_mean.isNotNull(), F.greatest(scenario_mean, F.lit(0.0)) * F.col("n_events"))
    return scenario_mean, scenario_total


def scenario_routes(
    routes: DataFrame, trips: DataFrame, delays: DataFrame, top_n: int = 10, factor: float = 0.5
) -> DataFrame:
    """Baseline and scenario delay per route of the delay table."""
    measured = route_delay_kpis(delays, routes).withColumnRenamed("impact_score", "baseline_total_delay_min")
    improved = _improved_routes(routes, trips, delays, top_n)
    joined = measured.join(F.broadcast(improved), "route_id", "left")
    flag = F.col("priority_rank").isNotNull()
    scenario_mean, scenario_total = _scenario_columns(factor, flag)
    return joined.select(
        "route_id", "route_short_name", "route_long_name", "n_events", "avg_delay_min",
        "share_over_5min", "share_on_time_or_early", "baseline_total_delay_min",
        flag.alias("is_improved"),
        scenario_mean.alias("scenario_avg_delay_min"),
        scenario_total.alias("scenario_total_delay_min"),
    )


def _summary_row(baseline: F.Column, scenario: F.Column) -> list[F.Column]:
    base = F.coalesce(baseline, F.lit(0.0))
    scen = F.coalesce(scenario, F.lit(0.0))
    reduction = base - scen
    pct = F.when(base > 0, reduction / base).otherwise(F.lit(0.0))
    return [
        base.alias("baseline_total_delay_min"),
        scen.alias("scenario_total_delay_min"),
        reduction.alias("reduction_delay_min"),
        pct.alias("reduction_pct"),
    ]


def scenario_summary(
    routes: DataFrame, trips: DataFrame, delays: DataFrame, top_n: int = 10, factor: float = 0.5
) -> DataFrame:
    """Network totals of the what-if as four (metric, value) rows."""
    per_route = scenario_routes(routes, trips, delays, top_n, factor)
    sums = per_route.agg(
        F.sum("baseline_total_delay_min").alias("b"), F.sum("scenario_total_delay_min").alias("s")
    )
    wide = sums.select(*_summary_row(F.col("b"), F.col("s")))
    return wide.unpivot([], wide.columns, "metric", "value")


def scenario_by_group(
    routes: DataFrame, trips: DataFrame, delays: DataFrame, top_n: int = 10, factor: float = 0.5
) -> DataFrame:
    """Both totals for improved routes and for the others."""
    per_route = scenario_routes(routes, trips, delays, top_n, factor)
    return per_route.groupBy("is_improved").agg(
        F.coalesce(F.sum("baseline_total_delay_min"), F.lit(0.0)).alias("baseline_total_delay_min"),
        F.coalesce(F.sum("scenario_total_delay_min"), F.lit(0.0)).alias("scenario_total_delay_min"),
    )


def scenario_grid(
    routes: DataFrame,
    trips: DataFrame,
    delays: DataFrame,
    top_ns: tuple[int, ...] = (5, 10, 20, 50),
    factors: tuple[float, ...] = (0.25, 0.5, 0.75, 1.0),
) -> DataFrame:
    """One summary row per (top_n, factor) of the grid.

    Routes are ranked once (top ``max(top_ns)``); every grid point is a pair
    of conditional sums in one aggregation over the route table.
    """
    measured = route_delay_kpis(delays, routes)
    improved = _improved_routes(routes, trips, delays, max(top_ns))
    joined = measured.join(F.broadcast(improved), "route_id", "left")
    rank = F.col("priority_rank")
    sums = [F.sum("impact_score").alias("b")]
    points = []
    for top_n in top_ns:
        for factor in factors:
            _, total = _scenario_columns(factor, rank.isNotNull() & (rank <= top_n))
            name = f"s_{len(points)}"
            sums.append(F.sum(total).alias(name))
            points.append((top_n, factor, name))
    totals = joined.agg(*sums)
    rows = [
        F.struct(F.lit(top_n).cast("int").alias("top_n"), F.lit(float(factor)).alias("improvement_factor"),
                 *_summary_row(F.col("b"), F.col(name)))
        for top_n, factor, name in points
    ]
    return totals.select(F.inline(F.array(*rows)))

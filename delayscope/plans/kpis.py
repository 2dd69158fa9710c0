"""KPI jobs over a store folder of Parquet tables.

Each ``run_*`` function reads the tables it needs from ``tables_dir`` and
returns the lazy result; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delayscope.operators import distributions as dist
from delayscope.operators import findings, punctuality, scenario, scoring, timetable
from delayscope.sources.tables import TransitTables


def _t(spark: SparkSession, tables_dir: str) -> TransitTables:
    return TransitTables(spark, tables_dir)


# Timetable

def run_network_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return timetable.network_counts(t.routes, t.trips, t.stops)


def run_route_schedule_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return timetable.route_schedule_kpis(t.routes, t.trips)


def run_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return timetable.top_routes(t.routes, t.trips, n=20)


def run_stop_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return timetable.stop_activity(t.stops, t.stop_times)


def run_top_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return timetable.top_stops(t.stops, t.stop_times, n=20)


def run_service_time_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timetable.service_time_columns(_t(spark, tables_dir).stop_times)


def run_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return timetable.headways(t.stop_times, t.trips)


def run_headway_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return timetable.headway_stats(t.stop_times, t.trips)


def run_headway_regularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return timetable.headway_regularity(t.stop_times, t.trips)


# Punctuality

def run_enrich_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return punctuality.enrich_delays(t.delays, t.routes)


def run_delay_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuality.delay_kpis(_t(spark, tables_dir).delays_or_empty())


def run_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuality.delay_summary(_t(spark, tables_dir).delays_or_empty())


def run_route_delay_kpis_via_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return punctuality.route_delay_kpis_via_trips(t.delays_or_empty(), t.trips, t.routes)


def run_route_delay_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return punctuality.route_delay_kpis(t.delays, t.routes)


def run_route_delay_kpis_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return punctuality.route_delay_kpis_named(t.delays, t.routes)


def run_stop_delay_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuality.stop_delay_kpis(_t(spark, tables_dir).delays)


def run_hour_delay_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuality.hour_delay_kpis(_t(spark, tables_dir).delays)


def run_daily_route_delay_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuality.daily_route_delay_kpis(_t(spark, tables_dir).delays)


def run_route_hour_delay_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuality.route_hour_delay_kpis(_t(spark, tables_dir).delays)


def run_stop_hour_delay_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuality.stop_hour_delay_kpis(_t(spark, tables_dir).delays)


def run_route_stop_delay_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuality.route_stop_delay_kpis(_t(spark, tables_dir).delays)


def run_weekday_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuality.weekday_delay_profile(_t(spark, tables_dir).delays)


def run_route_type_delay_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return punctuality.route_type_delay_kpis(t.delays, t.routes)


def run_delay_kpi_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return punctuality.delay_kpi_rollup(t.delays, t.routes)


def run_reason_delay_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuality.reason_delay_kpis(_t(spark, tables_dir).delays)


def run_delay_reason_mix_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuality.delay_reason_mix_by_route(_t(spark, tables_dir).delays)


def run_worst_routes_by_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return punctuality.worst_routes_by_delay(t.delays, t.routes, n=15, min_events=50)


def run_worst_routes_by_delay_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return punctuality.worst_routes_by_delay(t.delays, t.routes, n=15, min_events=None)


def run_worst_routes_by_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return punctuality.worst_routes_by_share(t.delays, t.routes, n=15)


# Distributions and findings

def run_profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    names = {"route_id": ["route_short_name", "route_long_name"]}
    return dist.profile_columns(punctuality.enrich_delays(t.delays, t.routes), names)


def run_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.delay_histogram(_t(spark, tables_dir).delays)


def run_delay_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.delay_box_stats(_t(spark, tables_dir).delays)


def run_route_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.route_delay_percentiles(_t(spark, tables_dir).delays)


def run_approx_route_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.approx_route_delay_quantiles(_t(spark, tables_dir).delays)


def run_approx_distinct_observed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.approx_distinct_observed_trips(_t(spark, tables_dir).delays)


def run_approx_top_severe_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.approx_top_severe_stops(_t(spark, tables_dir).delays)


def run_headline_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return findings.headline_findings(t.delays_or_empty(), t.routes)


# Scores and scenario

def run_route_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return scoring.route_priority(t.routes, t.trips, t.delays_or_empty())


def run_top_priority_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return scoring.top_priority_routes(t.routes, t.trips, t.delays_or_empty(), n=15)


def run_stop_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return scoring.stop_hotspots(t.stops, t.stop_times, t.delays_or_empty())


def run_top_hotspot_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return scoring.top_hotspot_stops(t.stops, t.stop_times, t.delays_or_empty(), n=15)


def run_scenario_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return scenario.scenario_routes(t.routes, t.trips, t.delays_or_empty(), top_n=10, factor=0.5)


def run_scenario_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return scenario.scenario_summary(t.routes, t.trips, t.delays_or_empty(), top_n=10, factor=0.5)


def run_scenario_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return scenario.scenario_by_group(t.routes, t.trips, t.delays_or_empty(), top_n=10, factor=0.5)


def run_scenario_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return scenario.scenario_grid(t.routes, t.trips, t.delays_or_empty())


def run_hourly_service_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return timetable.hourly_service_profile(t.routes, t.trips, t.stop_times)

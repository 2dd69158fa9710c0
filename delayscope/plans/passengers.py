"""Passenger, vehicle and timetable-change jobs over a store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.operators import journeys, passengers
from delayscope.plans.network import HUB_STOP
from delayscope.session import new_work_path
from delayscope.sources.daily_kpis import daily_measures, read_daily_kpis, replace_dates, update_daily_kpis
from delayscope.sources.tables import TransitTables


def run_missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TransitTables(spark, tables_dir)
    return passengers.missed_connections(t.delays, t.trips, t.stops)


def run_excess_wait_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TransitTables(spark, tables_dir)
    return passengers.excess_wait_time(t.delays, t.trips)


def run_disruption_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TransitTables(spark, tables_dir)
    return passengers.disruption_log(t.delays, t.trips)


def run_vehicle_delay_carryover(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TransitTables(spark, tables_dir)
    return passengers.vehicle_delay_carryover(t.delays, t.trips)


def run_timetable_change_report(spark: SparkSession, tables_dir: str, before: str = "2025-11-03", after: str = "2025-11-24") -> DataFrame:
    t = TransitTables(spark, tables_dir)
    return journeys.timetable_change_report(t.calendar, t.calendar_dates, t.trips, t.stop_times, before, after)


def run_earliest_arrivals(
    spark: SparkSession, tables_dir: str, source: str = HUB_STOP, date: str = "2025-11-10", start: str = "08:00:00"
) -> DataFrame:
    t = TransitTables(spark, tables_dir)
    return journeys.earliest_arrivals(t.calendar, t.calendar_dates, t.trips, t.stop_times, source, date, start)


def nightly_kpi_update(spark: SparkSession, tables_dir: str, path: str, cutoff: str) -> DataFrame:
    """Store the measures known before ``cutoff`` (UTC), then add everything recorded since."""
    delays = TransitTables(spark, tables_dir).delays
    since = F.to_timestamp(F.lit(f"{cutoff}+00:00"))
    replace_dates(daily_measures(delays.where(F.col("recorded_at") < since)), path)
    update_daily_kpis(delays, path, since)
    return read_daily_kpis(spark, path, since)


def run_nightly_kpi_update(spark: SparkSession, tables_dir: str, cutoff: str = "2025-11-24 00:00:00") -> DataFrame:
    return nightly_kpi_update(spark, tables_dir, new_work_path(spark, "nightly_kpi_update"), cutoff)

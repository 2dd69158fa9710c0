"""Passenger, vehicle and timetable-change jobs: result SQL and worked answers.

All names, ids and times of the small tables are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from delayscope.operators import journeys, passengers, result_sql
from delayscope.plans import passengers as jobs
from delayscope.sources.tables import DELAYS_SCHEMA, TransitTables
from tests.compare import assert_matches_sql, duckdb_over

JOBS = {
    "missed_connections": jobs.run_missed_connections,
    "excess_wait_time": jobs.run_excess_wait_time,
    "disruption_log": jobs.run_disruption_log,
    "vehicle_delay_carryover": jobs.run_vehicle_delay_carryover,
    "timetable_change_report": jobs.run_timetable_change_report,
    "nightly_kpi_update": jobs.run_nightly_kpi_update,
}
DAY = dt.date(2025, 11, 10)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, dataset, name):
    tables = f"{data_root}/{dataset}"
    assert_matches_sql(JOBS[name](spark, tables), duckdb_over(tables), result_sql(name), label=f"{name}@{dataset}")


def _delays(spark, rows):
    """Events as (trip, stop, planned, actual, delay)."""
    recorded = dt.datetime(2025, 11, 10, 12)
    return spark.createDataFrame([(DAY, t, s, None, p, a, d, None, recorded) for t, s, p, a, d in rows], DELAYS_SCHEMA)


def _trips(spark, rows):
    return spark.createDataFrame(rows, "trip_id string, route_id string, block_id string")


def test_connection_skips_the_own_route_and_counts_a_miss(spark):
    trips = _trips(spark, [("a1", "A", None), ("a2", "A", None), ("b1", "B", None), ("b2", "B", None)])
    delays = _delays(spark, [
        ("a1", "p1", "08:00:00", "08:12:00", 12.0),  # next other route: b1, gone at 08:10
        ("a2", "p2", "08:05:00", "08:05:00", 0.0),   # b1 as well, caught
        ("b1", "p1", "08:10:00", "08:10:00", 0.0),   # nothing of A follows
        ("b2", "p1", "08:31:00", "08:31:00", 0.0),
    ])
    stops = spark.createDataFrame([("p1", "S"), ("p2", "S")], "stop_id string, parent_station string")
    assert [tuple(r) for r in passengers.missed_connections(delays, trips, stops).collect()] == [("S", 2, 1, 0.5)]


def test_uneven_vehicles_lengthen_the_wait(spark):
    trips = _trips(spark, [(t, "A", None) for t in ("a1", "a2", "a3")])
    delays = _delays(spark, [
        ("a1", "p", "08:00:00", "08:00:00", 0.0), ("a2", "p", "08:10:00", "08:20:00", 10.0), ("a3", "p", "08:20:00", "08:20:00", 0.0),
    ])
    row = passengers.excess_wait_time(delays, trips).first()
    assert tuple(row) == ("A", 2, 5.0, 10.0, 5.0)


def test_disruption_continues_at_exactly_the_gap(spark):
    trips = _trips(spark, [("a1", "A", None), ("a2", "A", None)])
    delays = _delays(spark, [
        ("a1", "p", "07:50:00", "08:00:00", 10.0), ("a1", "q", "08:10:00", "08:30:00", 20.0), ("a2", "q", "08:50:00", "09:00:01", 10.0),
    ])
    rows = sorted(tuple(r)[2:] for r in passengers.disruption_log(delays, trips).collect())
    assert rows == [(28800, 30600, 2, 1, 2, 20.0), (32401, 32401, 1, 1, 1, 10.0)]


def test_vehicle_brings_its_delay_along(spark):
    trips = _trips(spark, [("a1", "A", "v"), ("a2", "A", "v"), ("a3", "A", None)])
    delays = _delays(spark, [
        ("a1", "p", "08:00:00", "08:00:00", 0.0), ("a1", "q", "08:20:00", "08:28:00", 8.0), ("a2", "q", "08:25:00", "08:30:00", 5.0),
        ("a3", "q", "08:40:00", "08:40:00", 0.0),
    ])
    assert [tuple(r)[1:] for r in passengers.vehicle_delay_carryover(delays, trips).collect()] == [("v", "a2", "a1", 5.0, 8.0, 5.0, 5.0)]


def _seconds(text):
    parts = (text or "").split(":")
    if len(parts) != 3 or not all(p.strip().isdigit() for p in parts):
        return None
    h, m, s = (int(p) for p in parts)
    return h * 3600 + m * 60 + s


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_earliest_arrivals_equal_a_plain_search(spark, data_root, dataset):
    t = TransitTables(spark, f"{data_root}/{dataset}")
    date = F.to_date(F.lit("2025-11-10"))
    text = F.date_format(date, "yyyyMMdd")
    exceptions = {(r.service_id, r.exception_type) for r in t.calendar_dates.where(F.col("date") == text).collect()}
    regular = {r.service_id for r in t.calendar.where((F.col("monday") == 1) & text.between(F.col("start_date"), F.col("end_date"))).collect()}
    services = {s for s in regular if (s, 2) not in exceptions} | {s for s, kind in exceptions if kind == 1}
    running = {r.trip_id for r in t.trips.collect() if r.service_id in services}
    calls = {}
    for r in t.stop_times.distinct().collect():
        if r.trip_id in running:
            calls.setdefault(r.trip_id, []).append(r)
    best, changed = {"003000000001": 8 * 3600}, True
    while changed:
        changed = False
        for trip in calls.values():
            for board in trip:
                departs = _seconds(board.departure_time)
                if board.pickup_type == 1 or departs is None or best.get(board.stop_id, 1 << 60) > departs:
                    continue
                for leave in trip:
                    arrives = _seconds(leave.arrival_time)
                    if leave.stop_sequence <= board.stop_sequence or leave.drop_off_type == 1 or arrives is None or arrives < departs:
                        continue
                    if arrives < best.get(leave.stop_id, 1 << 60):
                        best[leave.stop_id], changed = arrives, True
    got = jobs.run_earliest_arrivals(spark, f"{data_root}/{dataset}")
    assert {r.stop_id: r.arrival_sec for r in got.collect()} == best


def test_swapped_dates_swap_dropped_and_added(spark, data_root):
    t = TransitTables(spark, f"{data_root}/odd")
    tables = (t.calendar, t.calendar_dates, t.trips, t.stop_times)
    there = journeys.timetable_change_report(*tables, "2025-11-03", "2025-11-24").select("route_id", "n_kept", "n_dropped", "n_added")
    back = journeys.timetable_change_report(*tables, "2025-11-24", "2025-11-03").select("route_id", "n_kept", "n_added", "n_dropped")
    assert sorted(map(tuple, there.collect())) == sorted(map(tuple, back.collect()))


def test_update_leaves_untouched_dates_and_repeats(spark, data_root, scratch):
    import os

    from delayscope.sources.daily_kpis import update_daily_kpis

    path = f"{scratch}/daily"
    first = sorted(map(str, jobs.nightly_kpi_update(spark, f"{data_root}/odd", path, "2025-11-20 00:00:00").collect()))
    files = {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("service_date=")}
    since = F.to_timestamp(F.lit("2025-11-28 00:00:00+00:00"))
    delays = TransitTables(spark, f"{data_root}/odd").delays
    touched = {f"service_date={r.service_date}" for r in delays.where(F.col("recorded_at") >= since).select("service_date").distinct().collect()}
    update_daily_kpis(delays, path, since)
    for name, before in files.items():
        assert (sorted(os.listdir(f"{path}/{name}")) == before) == (name not in touched)
    from delayscope.sources.daily_kpis import read_daily_kpis

    again = read_daily_kpis(spark, path, F.to_timestamp(F.lit("2025-11-20 00:00:00+00:00")))
    assert sorted(map(str, again.collect())) == first

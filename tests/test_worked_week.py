"""Calendar, quality and observed-trip operators on one made-up week with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from delayscope.operators import calendar, quality, stations, trips

WEEK = ("2025-11-03", "2025-11-09")  # Monday to Sunday
MON, WED, SAT = dt.date(2025, 11, 3), dt.date(2025, 11, 5), dt.date(2025, 11, 8)

# "wk" runs on weekdays until Thursday, not on Wednesday, and also on Saturday;
# "we" is known only from its added Saturday; "off" never runs.
SERVICES = [("wk", 1, 1, 1, 1, 1, 0, 0, "20251101", "20251106"), ("off", 0, 0, 0, 0, 0, 0, 0, "20251101", "20251130")]
EXCEPTIONS = [("wk", "20251105", 2), ("wk", "20251108", 1), ("we", "20251108", 1)]
TRIPS = [("t1", "r1", "wk"), ("t2", "r1", "wk"), ("t3", "r2", "we"), ("t4", "r2", "off")]
CALLS = [("t1", "A"), ("t1", "B"), ("t2", "A"), ("t2", "B"), ("t3", "A"), ("unknown", "A")]
EVENTS = [
    (MON, "t1", "A", "r1", "08:00:00", "08:02:00", 2.0, None, "2025-11-03T08:03:00Z"),
    (MON, "t1", "A", "r1", "08:00:00", "08:04:00", 4.0, None, "2025-11-03T10:00:00Z"),  # corrects the row before
    (MON, "t1", "B", "r1", "08:10:00", "08:11:00", 1.0, None, "2025-11-03T08:12:00Z"),
    (MON, "t2", "A", "r1", "08:05:00", "08:05:00", 0.0, None, "2025-11-03T08:06:00Z"),
    (MON, "t2", "B", "r1", "08:15:00", "08:21:00", 6.0, None, "2025-11-03T08:22:00Z"),
    (WED, "t1", "A", "r1", "08:00:00", "08:00:00", 0.0, None, "2025-11-05T08:00:30Z"),  # its service does not run
    (SAT, "t3", "A", "r2", "09:00:00", "09:00:00", 0.0, None, "2025-11-09T09:00:00Z"),
]
EVENT_SCHEMA = (
    "service_date date, trip_id string, stop_id string, route_id string, planned_arrival string, "
    "actual_arrival string, delay_min double, reason string, recorded_at string"
)
CALL_SCHEMA = (
    "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int, "
    "pickup_type int, drop_off_type int"
)
FAULTY_CALLS = [
    ("t1", "08:00:00", "08:00:00", "A", 1, 0, 0),
    ("t1", "08:00:00", "08:00:00", "A", 1, 0, 0),
    ("unknown", "08:00:00", "08:00:00", "A", 1, 0, 0),
    ("t1", "08:00:00", "08:00:00", "Z", 2, 0, 0),
    ("t2", "late", "08:00:00", "A", 1, 0, 0),
]


@pytest.fixture(scope="module")
def week(spark):
    def events(rows):
        return spark.createDataFrame(rows, EVENT_SCHEMA).withColumn("recorded_at", F.to_timestamp("recorded_at"))

    days = ", ".join(f"{d} int" for d in calendar.WEEKDAY_COLUMNS)
    return SimpleNamespace(
        events=events,
        delays=events(EVENTS),
        calendar=spark.createDataFrame(SERVICES, f"service_id string, {days}, start_date string, end_date string"),
        calendar_dates=spark.createDataFrame(EXCEPTIONS, "service_id string, date string, exception_type int"),
        trips=spark.createDataFrame(TRIPS, "trip_id string, route_id string, service_id string"),
        stop_times=spark.createDataFrame(CALLS, "trip_id string, stop_id string"),
        faulty=spark.createDataFrame(FAULTY_CALLS, CALL_SCHEMA),
        stops=spark.createDataFrame([("A", "Alpha Str", None), ("B", " alpha STR ", "A"), ("C", "Gamma", "Q")], "stop_id string, stop_name string, parent_station string"),
        routes=spark.createDataFrame([("r1",), ("r2",), ("r3",)], "route_id string"),
    )


def rows(df) -> set[tuple]:
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_active_service_days(week):
    got = rows(calendar.active_service_days(week.calendar, week.calendar_dates, *WEEK))
    assert got == {("wk", 4, MON, SAT), ("we", 1, SAT, SAT), ("off", 0, None, None)}


def test_dated_scheduled_calls(week):
    got = rows(calendar.dated_scheduled_calls(week.calendar, week.calendar_dates, week.trips, week.stop_times, *WEEK))
    per_day = {3: (1, 2, 4), 4: (1, 2, 4), 5: (0, 0, 0), 6: (1, 2, 4), 7: (0, 0, 0), 8: (2, 3, 5), 9: (0, 0, 0)}
    assert got == {(dt.date(2025, 11, day), *counts) for day, counts in per_day.items()}


def test_observation_coverage(week):
    got = rows(calendar.observation_coverage(week.calendar, week.calendar_dates, week.trips, week.stop_times, week.delays, *WEEK))
    assert got == {("r1", 16, 4, 0.25), ("r2", 1, 1, 1.0)}


def test_observed_headways_and_bunching(week):
    got = rows(trips.observed_headways(week.delays, week.trips).drop("actual_sec"))
    assert got == {(MON, "r1", "A", "t2", 1.0), (MON, "r1", "B", "t2", 10.0)}
    assert rows(trips.bunching_counts(week.delays, week.trips)) == {("r1", 2, 1, 0.5)}


def test_trip_delay_summary(week):
    got = rows(trips.trip_delay_summary(week.delays))
    assert got == {
        (MON, "t1", 2, 4.0, 1.0, 4.0, -3.0), (MON, "t2", 2, 0.0, 6.0, 6.0, 6.0),
        (WED, "t1", 1, 0.0, 0.0, 0.0, 0.0), (SAT, "t3", 1, 0.0, 0.0, 0.0, 0.0),
    }


def test_late_event_report(week):
    assert rows(trips.late_event_report(week.delays)) == {(MON, 5, 1, 0.2, 116.0), (WED, 1, 0, 0.0, 0.5), (SAT, 1, 1, 1.0, 1440.0)}


def test_station_delay_kpis(week):
    (got,) = stations.station_delay_kpis(week.delays, week.stops).collect()
    assert tuple(got) == ("alpha str", 2, 7, pytest.approx(13 / 7), pytest.approx(1 / 7), pytest.approx(3 / 7))


def test_stop_times_validation(week):
    got = sorted((r.trip_id, r.stop_id, r.issue or "") for r in quality.stop_times_validation(week.faulty, week.trips, week.stops).collect())
    assert got == [
        ("t1", "A", ""), ("t1", "A", "repeated_row"), ("t1", "Z", "unknown_stop"), ("t2", "A", "bad_time"), ("unknown", "A", "unknown_trip"),
    ]


def test_feed_integrity_report(spark, week):
    more_trips = week.trips.union(spark.createDataFrame([("t5", "r9", "s9")], week.trips.schema))
    wrong_route = (SAT, "t3", "A", "r1", "09:00:00", "09:00:00", 0.0, None, "2025-11-09T09:00:00Z")
    unknown = (MON, "unknown", "Z", "r1", "08:00:00", "08:00:00", 0.0, None, "2025-11-03T08:00:00Z")
    delays = week.events([*EVENTS, wrong_route, wrong_route, unknown])
    got = quality.feed_integrity_report(
        week.routes, more_trips, week.stops, week.faulty, week.calendar, week.calendar_dates, delays
    )
    assert {r.check: r.n_rows for r in got.collect()} == {
        "trips_unknown_route": 1, "trips_unknown_service": 1, "stop_times_unknown_trip": 1, "stop_times_unknown_stop": 1,
        "stops_unknown_parent": 1, "delays_unknown_trip": 1, "delays_unknown_stop": 1, "delays_route_mismatch": 2,
        "routes_without_trips": 1, "stops_without_calls": 2, "stop_times_repeated_rows": 1, "delays_repeated_rows": 1,
    }

"""A ten-call timetable and seven delay events with hand-worked answers.

All names, ids and times are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

ROUTES = [
    ("r1", "S1", None, 109),
    ("r2", "468", "Park line", 700),
    ("r3", None, "Night line", 700),
    ("r4", "M4", None, 900),
    ("r5", "X9", None, 700),
]
TRIPS = [("t1", "r1"), ("t2", "r1"), ("t3", "r1"), ("t4", "r1"), ("t5", "r2"), ("t6", "r2"), ("t7", "r3"), ("t8", "r4")]
STOPS = [("A", "Alpha", 52.5, 13.4), ("B", "Beta, Nord", 52.6, 13.5), ("C", "Alpha", 52.7, 13.6), ("D", "Unused", 52.8, 13.7)]
STOP_TIMES = [
    ("t1", "A", "08:00:00"), ("t2", "A", "08:10:00"), ("t3", "A", "08:10:00"), ("t4", "A", "08:40:00"),
    ("t1", "B", "08:05:00"), ("t2", "B", "08:20:00"), ("t5", "B", "23:50:00"), ("t6", "B", "24:20:00"),
    ("t7", "C", "0:01:00"), ("t8", "A", "30:00:00"),
]
D = dt.date(2025, 11, 1)
DELAYS = [
    (D, "t1", "A", "r1", "08:00:00", "08:00:00", 0.0, "on_time"),
    (D, "t2", "A", "r1", "08:10:00", "08:15:00", 5.0, "vehicle_late"),
    (D, "t3", "A", "r1", "08:10:00", "08:16:00", 6.0, "congestion"),
    (D, "t1", "B", "r1", "08:05:00", "08:18:00", 13.0, "signal_failure"),
    (D, "t5", "B", "r2", "23:50:00", "24:02:00", 12.0, "congestion"),
    (D, "t6", "B", "r2", "24:20:00", "24:18:00", -2.0, "early_departure"),
    (D, "t7", "C", "r3", "0:01:00", "00:00:00", -3.0, "early_departure"),
]
DELAY_SCHEMA = (
    "service_date date, trip_id string, stop_id string, route_id string, planned_arrival string, "
    "actual_arrival string, delay_min double, reason string"
)


class Feed:
    def __init__(self, spark: SparkSession, delays=None):
        self.routes = spark.createDataFrame(ROUTES, "route_id string, route_short_name string, route_long_name string, route_type int")
        self.trips = spark.createDataFrame(TRIPS, "trip_id string, route_id string")
        self.stops = spark.createDataFrame(STOPS, "stop_id string, stop_name string, stop_lat double, stop_lon double")
        self.stop_times = spark.createDataFrame(STOP_TIMES, "trip_id string, stop_id string, arrival_time string")
        self.delays: DataFrame = spark.createDataFrame(DELAYS if delays is None else delays, DELAY_SCHEMA)


def by(df: DataFrame, key: str) -> dict:
    return {r[key]: r for r in df.collect()}

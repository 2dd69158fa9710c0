"""Data quality: re-sent copies, corrections, validation and integrity.

Feeds re-send rows (exact copies) and send corrections (a later row for the
same call and date).  Copies are removed with a distinct aggregation whose
map-side combine turns a heavily repeated row into one partial row per task.
Corrections resolve to the row with the latest ``recorded_at`` per key; the
merge is commutative, associative and idempotent, so batches can arrive in
any order and be replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.functions.service_time import service_seconds
from delayscope.sources.tables import DELAY_COLUMNS

EVENT_KEY = ("service_date", "trip_id", "stop_id")


def delay_event_dedup(delays: DataFrame) -> DataFrame:
    """One row per distinct delay row (nulls equal nulls, text exact)."""
    return delays.select(*DELAY_COLUMNS).distinct()


def latest_per_key(rows: DataFrame, key: tuple[str, ...] = EVENT_KEY, version: str = "recorded_at") -> DataFrame:
    """The row with the largest ``version`` per key.

    ``max`` over a struct led by the version is deterministic: rows sharing
    key and version are equal, and it combines map-side like any aggregate.
    """
    others = [c for c in rows.columns if c not in key and c != version]
    best = rows.groupBy(*key).agg(F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in [version, *others]]).select(*rows.columns)


def merge_latest(stored: DataFrame | None, incoming: DataFrame, key: tuple[str, ...] = EVENT_KEY) -> DataFrame:
    """Upsert: incoming rows replace stored ones only when recorded later."""
    incoming = incoming.select(*DELAY_COLUMNS)
    rows = incoming if stored is None else stored.select(*DELAY_COLUMNS).unionByName(incoming)
    return latest_per_key(rows, key)


def delay_validation(delays: DataFrame, trips: DataFrame) -> DataFrame:
    """Every event with the first failed check as ``issue`` (null when clean).

    Checks in order: bad_planned_time, missing_delay, unknown_trip,
    route_mismatch, actual_mismatch.
    """
    known = trips.select("trip_id", F.col("route_id").alias("_trip_route"), F.lit(True).alias("_known"))
    # Times are parsed once per row; the checks below only compare numbers.
    parsed = delays.withColumns(
        {"_planned": service_seconds("planned_arrival"), "_actual": service_seconds("actual_arrival")}
    )
    joined = parsed.join(known, "trip_id", "left")
    planned, actual = F.col("_planned"), F.col("_actual")
    expected = F.round(F.greatest(planned + F.col("delay_min") * F.lit(60.0), F.lit(0.0)), 0).cast("long")
    issue = (
        F.when(planned.isNull(), "bad_planned_time")
        .when(F.col("delay_min").isNull(), "missing_delay")
        .when(F.col("_known").isNull(), "unknown_trip")
        .when(F.col("route_id").isNotNull() & (F.col("route_id") != F.col("_trip_route")), "route_mismatch")
        .when(actual.isNull() | (actual != expected), "actual_mismatch")
    )
    return joined.select(*DELAY_COLUMNS, issue.alias("issue"))


STOP_TIME_COLUMNS = ("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence", "pickup_type", "drop_off_type")


def stop_times_validation(stop_times: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Every scheduled call with the first failed check as ``issue``.

    Checks: unknown_trip, unknown_stop, bad_time, repeated_row (every exact
    copy but one).  Copies are numbered side by side after one shuffle of the
    rows; a count of distinct rows would hold those of a whole file split in
    each task's memory.
    """
    cols = list(STOP_TIME_COLUMNS)
    copies = Window.partitionBy(*cols).orderBy("trip_id")
    with_refs = (
        stop_times.select(*cols, F.row_number().over(copies).alias("_copy"))
        .join(trips.select("trip_id", F.lit(True).alias("_trip_ok")).distinct(), "trip_id", "left")
        .join(stops.select("stop_id", F.lit(True).alias("_stop_ok")).distinct(), "stop_id", "left")
    )

    def bad(c):
        return F.col(c).isNotNull() & service_seconds(c).isNull()

    issue = (
        F.when(F.col("_trip_ok").isNull(), "unknown_trip")
        .when(F.col("_stop_ok").isNull(), "unknown_stop")
        .when(bad("arrival_time") | bad("departure_time"), "bad_time")
        .when(F.col("_copy") > 1, "repeated_row")
    )
    return with_refs.select(*cols, issue.alias("issue"))


def feed_integrity_report(
    routes: DataFrame,
    trips: DataFrame,
    stops: DataFrame,
    stop_times: DataFrame,
    calendar: DataFrame,
    calendar_dates: DataFrame,
    delays: DataFrame,
) -> DataFrame:
    """Counts of broken references and repeated rows across the tables.

    Each large table is read in one pass: its references are flagged with
    left joins against the distinct ids of the small tables and all its
    checks are counted in one aggregate.  Repeated rows are all rows minus
    distinct rows (the distinct count combines map-side).
    """
    route_ids = routes.select("route_id").distinct().withColumn("_route_ok", F.lit(True))
    trip_ids = trips.select("trip_id", F.col("route_id").alias("_trip_route")).withColumn("_trip_ok", F.lit(True))
    stop_ids = stops.select("stop_id").distinct().withColumn("_stop_ok", F.lit(True))
    services = (
        calendar.select("service_id").unionByName(calendar_dates.select("service_id")).distinct()
        .withColumn("_service_ok", F.lit(True))
    )

    def rows(**counts: F.Column) -> DataFrame:
        return F.inline(F.array(*[F.struct(F.lit(k).alias("check"), v.cast("long").alias("n_rows")) for k, v in counts.items()]))

    def missing(flag: str) -> F.Column:
        return F.count_if(F.col(flag).isNull())

    trip_checks = (
        trips.join(route_ids, "route_id", "left").join(services, "service_id", "left")
        .agg(missing("_route_ok").alias("a"), missing("_service_ok").alias("b"))
        .select(rows(trips_unknown_route=F.col("a"), trips_unknown_service=F.col("b")))
    )
    call_checks = (
        stop_times.select("trip_id", "stop_id")
        .join(trip_ids.select("trip_id", "_trip_ok").distinct(), "trip_id", "left")
        .join(stop_ids, "stop_id", "left")
        .agg(missing("_trip_ok").alias("a"), missing("_stop_ok").alias("b"))
        .select(rows(stop_times_unknown_trip=F.col("a"), stop_times_unknown_stop=F.col("b")))
    )
    parents = stop_ids.select(F.col("stop_id").alias("parent_station"), F.col("_stop_ok").alias("_parent_ok"))
    stop_checks = (
        stops.join(parents, "parent_station", "left")
        .agg(F.count_if(F.col("parent_station").isNotNull() & F.col("_parent_ok").isNull()).alias("a"))
        .select(rows(stops_unknown_parent=F.col("a")))
    )
    mismatch = F.col("route_id").isNotNull() & F.col("_trip_ok").isNotNull() & (F.col("route_id") != F.col("_trip_route"))
    delay_checks = (
        delays.select("trip_id", "stop_id", "route_id")
        .join(trip_ids, "trip_id", "left")
        .join(stop_ids, "stop_id", "left")
        .agg(missing("_trip_ok").alias("a"), missing("_stop_ok").alias("b"), F.count_if(mismatch).alias("c"))
        .select(rows(delays_unknown_trip=F.col("a"), delays_unknown_stop=F.col("b"), delays_route_mismatch=F.col("c")))
    )
    used_routes = trips.select("route_id").distinct().withColumn("_used", F.lit(True))
    used_stops = stop_times.select("stop_id").distinct().withColumn("_used", F.lit(True))
    unused = (
        routes.join(used_routes, "route_id", "left").agg(missing("_used").alias("a"))
        .select(rows(routes_without_trips=F.col("a")))
        .unionByName(stops.join(used_stops, "stop_id", "left").agg(missing("_used").alias("a")).select(rows(stops_without_calls=F.col("a"))))
    )

    def repeats(name: str, df: DataFrame) -> DataFrame:
        n_distinct = df.distinct().select(F.count(F.lit(1))).scalar()
        return df.agg((F.count(F.lit(1)) - n_distinct).alias("n_rows")).select(F.lit(name).alias("check"), "n_rows")

    return (
        trip_checks.unionByName(call_checks)
        .unionByName(stop_checks)
        .unionByName(delay_checks)
        .unionByName(unused)
        .unionByName(repeats("stop_times_repeated_rows", stop_times))
        .unionByName(repeats("delays_repeated_rows", delays))
    )

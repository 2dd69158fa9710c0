"""What delays mean for passengers and vehicles.

All of these first reduce events to the latest row per (service_date, trip,
stop); the route of an event is its trip's.  Groups that can grow large (a hub
station, a busy route) are reduced to one row per second of the service day
before they are ordered, so the length of an ordered group is bounded by the
seconds of a day, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.functions.service_time import service_seconds
from delayscope.operators.quality import latest_per_key


def observed_calls(delays: DataFrame, trips: DataFrame) -> DataFrame:
    """Latest event per call and date with its trip's route and both times in seconds.

    Events of unknown trips, and those with a time that does not parse, drop.
    """
    latest = latest_per_key(delays).select(
        "service_date", "trip_id", "stop_id",
        service_seconds("planned_arrival").alias("planned_sec"), service_seconds("actual_arrival").alias("actual_sec"),
    )
    return latest.where(F.col("planned_sec").isNotNull() & F.col("actual_sec").isNotNull()).join(
        trips.select("trip_id", "route_id"), "trip_id"
    )


def excess_wait_time(delays: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean passenger wait per route, as planned and as operated.

    Passengers who arrive at random wait ``sum(h^2) / (2 * sum(h))`` on average
    for headways ``h``.  Headways lie between neighbours of one (service_date,
    route, stop), in planned and in actual order.  Equal times give headways of
    zero, which add nothing to either sum, so distinct seconds suffice.
    """
    group = ["service_date", "route_id", "stop_id", "kind"]
    times = observed_calls(delays, trips).select(
        "service_date", "route_id", "stop_id",
        F.inline(
            F.array(
                F.struct(F.lit("planned").alias("kind"), F.col("planned_sec").alias("sec")),
                F.struct(F.lit("actual").alias("kind"), F.col("actual_sec").alias("sec")),
            )
        ),
    )
    ticks = times.groupBy(*group, "sec").agg(F.count(F.lit(1)).alias("_calls"))
    gap = F.col("sec") - F.lag("sec").over(Window.partitionBy(*group).orderBy("sec"))
    gaps = ticks.select("route_id", "kind", "_calls", gap.cast("double").alias("_gap"))

    def of(kind: str, value) -> F.Column:
        return F.sum(F.when(F.col("kind") == kind, value))

    def wait(kind: str) -> F.Column:
        return F.try_divide(of(kind, F.col("_gap") * F.col("_gap")), 2 * of(kind, F.col("_gap"))) / 60.0

    n = of("planned", F.col("_calls") - F.when(F.col("_gap").isNull(), 1).otherwise(0))
    per_route = gaps.groupBy("route_id").agg(
        n.cast("long").alias("n_headways"), wait("planned").alias("planned_wait_min"), wait("actual").alias("actual_wait_min")
    )
    return per_route.where(F.col("n_headways") > 0).withColumn(
        "excess_wait_min", F.col("actual_wait_min") - F.col("planned_wait_min")
    )


def disruption_log(delays: DataFrame, trips: DataFrame, gap_min: int = 30) -> DataFrame:
    """Spells of severe delays per service date and route.

    Severe events (over five minutes late) in order of their actual time belong
    to one disruption while no two neighbours are more than ``gap_min`` apart.
    """
    severe = (
        latest_per_key(delays)
        .select("service_date", "trip_id", "stop_id", "delay_min", service_seconds("actual_arrival").alias("_sec"))
        .where((F.col("delay_min") > 5) & F.col("_sec").isNotNull())
        .join(trips.select("trip_id", "route_id"), "trip_id")
    )
    group = ["service_date", "route_id"]
    w = Window.partitionBy(*group).orderBy("_sec")
    previous = F.lag("_sec").over(w)
    starts = severe.select(*group, "_sec").distinct().select(
        *group, "_sec", F.when(previous.isNull() | (F.col("_sec") - previous > gap_min * 60), F.col("_sec")).alias("_start")
    )
    spells = starts.select(*group, "_sec", F.last("_start", ignorenulls=True).over(w).alias("start_sec"))
    return (
        severe.join(spells, [*group, "_sec"])
        .groupBy(*group, "start_sec")
        .agg(
            F.max("_sec").alias("end_sec"),
            F.count(F.lit(1)).alias("n_events"),
            F.count_distinct("trip_id").alias("n_trips"),
            F.count_distinct("stop_id").alias("n_stops"),
            F.max("delay_min").alias("max_delay_min"),
        )
    )


def vehicle_delay_carryover(delays: DataFrame, trips: DataFrame) -> DataFrame:
    """Delay that a vehicle brings from one trip into its next.

    Trips of one block are worked by one vehicle.  Every observed trip but the
    first of its block and date is compared with the vehicle's trip before it.
    The ordered group is one vehicle's trips of one day.
    """
    events = latest_per_key(delays).select(
        "service_date", "trip_id", "stop_id", "delay_min", service_seconds("planned_arrival").alias("_sec")
    ).where(F.col("delay_min").isNotNull() & F.col("_sec").isNotNull())
    event = F.struct("_sec", "stop_id", "delay_min")
    runs = events.groupBy("service_date", "trip_id").agg(F.min(event).alias("_first"), F.max(event).alias("_last"))
    blocks = trips.where(F.col("block_id").isNotNull()).select("trip_id", "block_id")
    w = Window.partitionBy("service_date", "block_id").orderBy("_first._sec", "trip_id")
    pairs = runs.join(blocks, "trip_id").select(
        "service_date", "block_id", "trip_id", "_first",
        F.lag("trip_id").over(w).alias("previous_trip_id"), F.lag("_last").over(w).alias("_before"),
    )
    carried = F.greatest(F.lit(0.0), F.least("previous_end_delay_min", "start_delay_min"))
    return pairs.where(F.col("previous_trip_id").isNotNull()).select(
        "service_date", "block_id", "trip_id", "previous_trip_id",
        ((F.col("_first._sec") - F.col("_before._sec")) / 60.0).alias("layover_min"),
        F.col("_before.delay_min").alias("previous_end_delay_min"),
        F.col("_first.delay_min").alias("start_delay_min"),
    ).withColumn("carried_min", carried)


def missed_connections(
    delays: DataFrame, trips: DataFrame, stops: DataFrame, min_change: int = 3, max_wait: int = 20
) -> DataFrame:
    """Per station, arrivals with a planned connection and how many of them miss it.

    The connection of an arrival is the first planned arrival of another route
    at the same place, ``min_change`` to ``max_wait`` minutes later (ties by
    trip, then stop).  It is missed when the other vehicle was there before the
    passenger.

    For any arrival, the connection is the first event after the change time,
    or, if that is of the arrival's own route, the next event of a different
    route.  So each second of a place needs only its first event and its first
    event of a second route, and one ordered pass finds both for every second.
    """
    parents = stops.select("stop_id", "parent_station")
    calls = observed_calls(delays, trips).join(parents, "stop_id", "left").withColumn(
        "place_id", F.coalesce("parent_station", "stop_id")
    )
    place = ["service_date", "place_id"]
    event = F.struct("trip_id", "stop_id", "actual_sec")
    per_route = calls.groupBy(*place, "planned_sec", "route_id").agg(F.min(event).alias("_event"))
    first_two = Window.partitionBy(*place, "planned_sec").orderBy("_event")
    candidates = per_route.withColumn("_nth", F.row_number().over(first_two)).where(F.col("_nth") <= 2)

    # Backwards through the day: the last event seen is the next one in time.
    backwards = Window.partitionBy(*place).orderBy(F.desc("planned_sec"), F.desc("_nth"))
    connection = F.struct("planned_sec", "route_id", "actual_sec")
    differs_from_before = ~F.col("route_id").eqNullSafe(F.lead("route_id").over(backwards))
    marked = candidates.select(
        *place, "planned_sec", "route_id", "_nth", F.col("_event.actual_sec").alias("actual_sec"),
        differs_from_before.alias("_starts_run"),
    )
    next_other = F.last(F.when(F.col("_starts_run"), connection), ignorenulls=True).over(
        backwards.rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline = marked.select(
        *place, F.col("planned_sec").alias("_at"), "_nth", F.lit(None).cast("long").alias("planned_sec"),
        F.struct(connection.alias("first"), next_other.alias("other")).alias("_next"),
    )
    changes = marked.where(F.col("_nth") == 1).select(
        *place, (F.col("planned_sec") + min_change * 60).alias("_at"), F.lit(0).alias("_nth"), "planned_sec",
        F.lit(None).cast(timeline.schema["_next"].dataType).alias("_next"),
    )
    seen = Window.partitionBy(*place).orderBy(F.desc("_at"), F.desc("_nth")).rowsBetween(Window.unboundedPreceding, 0)
    found = (
        timeline.unionByName(changes)
        .select(*place, "planned_sec", F.last("_next", ignorenulls=True).over(seen).alias("_next"))
        .where(F.col("planned_sec").isNotNull() & F.col("_next").isNotNull())
    )
    own_route = F.col("_next.first.route_id").eqNullSafe(F.col("route_id"))
    chosen = F.when(own_route, F.col("_next.other")).otherwise(F.col("_next.first"))
    return (
        calls.join(found, [*place, "planned_sec"])
        .select("place_id", "planned_sec", "actual_sec", chosen.alias("_to"))
        .where(F.col("_to.planned_sec") <= F.col("planned_sec") + max_wait * 60)
        .groupBy("place_id")
        .agg(
            F.count(F.lit(1)).alias("n_connections"),
            F.count_if(F.col("_to.actual_sec") < F.col("actual_sec")).alias("n_missed"),
        )
        .withColumn("missed_share", F.col("n_missed") / F.col("n_connections"))
    )

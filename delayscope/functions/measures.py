"""The four delay measures shared by every punctuality KPI.

* ``n_events`` -- all rows, repeats and null delays included;
* ``avg_delay_min`` -- mean of the non-null delays (early runs are negative);
* ``share_over_5min`` -- rows with ``delay_min > 5`` over all rows;
* ``share_on_time_or_early`` -- rows with ``delay_min <= 0`` over all rows.

A delay above 0 and at most 5 minutes, or a null delay, is in neither share.

The measures are decomposable, so they are also offered as partial sums that
can be computed per fine key (route, stop), joined to a dimension table and
re-aggregated per coarse key (mode, station).  Aggregating before the join
keeps the join small and turns a hot key into one partial row per task.

``summed_events`` reduces the event table once to partial sums per call.  The
KPI operators take its rows in place of events, so that a report with many
tables reads the events once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEVERE_MINUTES = 5.0

PARTIAL_COLUMNS = ("_n", "_n_delay", "_sum_delay", "_n_severe", "_n_on_time")


def delay_measures(
    delay: str = "delay_min",
    count_name: str = "n_events",
    with_on_time: bool = True,
) -> list[Column]:
    """Aggregate expressions for the four measures over raw delay rows."""
    d = F.col(delay)
    n = F.count(F.lit(1))
    cols = [
        n.alias(count_name),
        F.avg(d).alias("avg_delay_min"),
        F.try_divide(F.count_if(d > SEVERE_MINUTES), n).alias("share_over_5min"),
    ]
    if with_on_time:
        cols.append(F.try_divide(F.count_if(d <= 0), n).alias("share_on_time_or_early"))
    return cols


def partial_measures(delay: str = "delay_min") -> list[Column]:
    """Re-aggregatable partial sums of the measures over raw delay rows."""
    d = F.col(delay)
    return [
        F.count(F.lit(1)).alias("_n"),
        F.count(d).alias("_n_delay"),
        F.sum(d).alias("_sum_delay"),
        F.count_if(d > SEVERE_MINUTES).alias("_n_severe"),
        F.count_if(d <= 0).alias("_n_on_time"),
    ]


def summed_events(delays: DataFrame) -> DataFrame:
    """Partial sums per route, trip, stop and planned time, over all service dates."""
    return delays.groupBy("route_id", "trip_id", "stop_id", "planned_arrival").agg(*partial_measures())


def partials_of(rows: DataFrame) -> list[Column]:
    """Aggregate expressions for partial sums over events or summed events."""
    return merge_partials() if "_n" in rows.columns else partial_measures()


def measures_per(rows: DataFrame, key: str | Column, count_name: str = "n_events", with_on_time: bool = True) -> DataFrame:
    """The measures per ``key`` over events or summed events."""
    grouped = rows.groupBy(key)
    if "_n" not in rows.columns:
        return grouped.agg(*delay_measures(count_name=count_name, with_on_time=with_on_time))
    sums = grouped.agg(*merge_partials())
    return sums.select(*[c for c in sums.columns if c not in PARTIAL_COLUMNS], *finish_partials(count_name, with_on_time))


def merge_partials() -> list[Column]:
    """Aggregate expressions that add partial sums of several groups."""
    return [F.sum(c).alias(c) for c in PARTIAL_COLUMNS]


def finish_partials(count_name: str = "n_events", with_on_time: bool = True) -> list[Column]:
    """Turn partial sums into the four measures (a projection)."""
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    cols = [
        n.alias(count_name),
        F.try_divide(F.col("_sum_delay"), F.col("_n_delay")).cast("double").alias("avg_delay_min"),
        F.try_divide(F.col("_n_severe"), F.col("_n")).cast("double").alias("share_over_5min"),
    ]
    if with_on_time:
        cols.append(
            F.try_divide(F.col("_n_on_time"), F.col("_n")).cast("double").alias("share_on_time_or_early")
        )
    return cols


def impact(avg: str = "avg_delay_min", n: str = "n_events") -> Column:
    """``max(mean, 0) * count``; the floor applies to the mean, not each event.

    Null when the mean is null (a group whose delays are all null).
    """
    a = F.col(avg)
    return F.when(a.isNotNull(), F.greatest(a, F.lit(0.0)) * F.col(n))

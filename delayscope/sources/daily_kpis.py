"""Stored daily route delay measures, kept up to date without full rebuilds.

The table is partitioned by service date.  An update recomputes only the dates
that newly recorded events touch, each from all of its events, so late reports
and corrections count and the table always equals a full recomputation.
Replacing whole dates makes a rerun, or a restart after a stop, end in the same
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayscope.functions.measures import delay_measures
from delayscope.operators.quality import latest_per_key

STORED_SCHEMA = (
    "route_id string, n_events bigint, avg_delay_min double, share_over_5min double, "
    "share_on_time_or_early double, last_recorded_at timestamp, service_date date"
)


def daily_measures(delays: DataFrame) -> DataFrame:
    """Delay measures per (service_date, route) over the latest row of each call.

    ``last_recorded_at`` is the newest recording time of the whole date.
    """
    per_route = latest_per_key(delays.select("service_date", "trip_id", "stop_id", "route_id", "delay_min", "recorded_at")).groupBy(
        "service_date", "route_id"
    ).agg(*delay_measures(), F.max("recorded_at").alias("_last"))
    return per_route.withColumn("last_recorded_at", F.max("_last").over(Window.partitionBy("service_date"))).drop("_last")


def replace_dates(measures: DataFrame, path: str) -> None:
    """Write the measures' service dates whole; other stored dates stay as they are."""
    writer = measures.repartition("service_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("service_date").parquet(path)


def update_daily_kpis(delays: DataFrame, path: str, recorded_from: Column) -> None:
    """Rewrite the dates with events recorded at or after ``recorded_from``."""
    touched = delays.where(F.col("recorded_at") >= recorded_from).select("service_date").distinct()
    replace_dates(daily_measures(delays.join(F.broadcast(touched), "service_date", "left_semi")), path)


def read_daily_kpis(spark: SparkSession, path: str, recorded_from: Column) -> DataFrame:
    """The stored table; ``updated`` marks dates with events since ``recorded_from``."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(path)
    return stored.select(
        "service_date", "route_id", "n_events", "avg_delay_min", "share_over_5min", "share_on_time_or_early",
        (F.col("last_recorded_at") >= recorded_from).alias("updated"),
    )

"""Quality, calendar and trip-level jobs over a store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.operators import calendar, quality, revisions, stations, trips
from delayscope.session import new_work_path
from delayscope.sources.tables import TransitTables


def _t(spark, d):
    return TransitTables(spark, d)


def write_checked(df: DataFrame, out_dir: str) -> DataFrame:
    """Write clean rows to ``valid`` and failing rows to ``quarantine``.

    One pass: rows are written partitioned by outcome, and the two tables are
    the two partitions.  Each task keeps a file of both open, so it need not
    sort its rows by outcome first, which would hold them all in memory.
    Returns all rows, read back, with their issue.
    """
    spark = df.sparkSession
    outcome = F.when(F.col("issue").isNull(), "valid").otherwise("quarantine")
    open_files = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(open_files)
    spark.conf.set(open_files, "2")
    try:
        df.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    finally:
        spark.conf.set(open_files, before)
    return spark.read.parquet(out_dir).select(*df.columns)


def run_delay_event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_path(spark, "delay_event_dedup")
    quality.delay_event_dedup(_t(spark, tables_dir).delays).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_delay_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return write_checked(quality.delay_validation(t.delays, t.trips), new_work_path(spark, "delay_validation"))


def run_stop_times_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return write_checked(
        quality.stop_times_validation(t.stop_times, t.trips, t.stops), new_work_path(spark, "stop_times_validation")
    )


def run_feed_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.feed_integrity_report(t.routes, t.trips, t.stops, t.stop_times, t.calendar, t.calendar_dates, t.delays_or_empty())


def run_dated_scheduled_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return calendar.dated_scheduled_calls(t.calendar, t.calendar_dates, t.trips, t.stop_times)


def run_active_service_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return calendar.active_service_days(t.calendar, t.calendar_dates)


def run_observation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return calendar.observation_coverage(t.calendar, t.calendar_dates, t.trips, t.stop_times, t.delays)


def run_trip_delay_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trip_delay_progression(_t(spark, tables_dir).delays)


def run_trip_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trip_delay_summary(_t(spark, tables_dir).delays)


def run_observed_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return trips.observed_headways(t.delays, t.trips)


def run_bunching_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return trips.bunching_counts(t.delays, t.trips, threshold_min=2.0)


def run_kpi_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.kpi_revisions(_t(spark, tables_dir).delays, publish_after_hours=30)


def run_late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.late_event_report(_t(spark, tables_dir).delays, limit_min=60.0)


def run_station_delay_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return stations.station_delay_kpis(t.delays, t.stops)


def delay_event_upsert(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Merge the stored delays into a keyed table where the latest row wins."""
    from delayscope.operators.quality import EVENT_KEY
    from delayscope.sources.keyed import LatestRowTable
    from delayscope.sources.tables import DELAY_COLUMNS

    table = LatestRowTable(spark, root, key=list(EVENT_KEY), version=["recorded_at"], columns=list(DELAY_COLUMNS))
    table.merge(_t(spark, tables_dir).delays, batch_id=0)
    return table.read()


def run_delay_event_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_event_upsert(spark, tables_dir, new_work_path(spark, "delay_event_upsert"))


def run_route_delay_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return trips.route_delay_gain(t.delays, t.trips)


def run_segment_run_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return trips.segment_run_times(t.delays, t.trips)

"""Export jobs: KPI tables written as headered CSV for BI tools.

Each report computes its tables lazily, writes them below an output folder
and returns its main table read back from the written files.  Jobs that
take only ``(spark, tables_dir)`` write below a fresh folder in the shared
checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.functions.measures import summed_events
from delayscope.functions.ranking import top_k, with_rank
from delayscope.operators import punctuality, scenario, scoring, timetable
from delayscope.session import new_work_path
from delayscope.sources.export import exported_row_counts, read_csv, read_export, write_csv, write_exports
from delayscope.sources.feed import ingest_feed
from delayscope.sources.delays import ingest_delays
from delayscope.sources.publish import current_run_folder, new_run_folder, publish
from delayscope.sources.tables import TransitTables

STOP_EXPORT_LIMIT = 5000


def _summed(delays: DataFrame) -> DataFrame:
    """The events' partial sums, written once for all tables of a report."""
    path = new_work_path(delays.sparkSession, "summed_events")
    summed_events(delays).write.parquet(path)
    return delays.sparkSession.read.parquet(path)


def _write(df: DataFrame, path: str) -> tuple[str, object]:
    write_csv(df, path)
    return path, df.schema


def stop_activity_export(t: TransitTables, limit: int = STOP_EXPORT_LIMIT) -> DataFrame:
    """The ``limit`` busiest stops (a capped export for map tools), ties by stop_id."""
    active = timetable.stop_activity(t.stops, t.stop_times)
    return top_k(active, limit, [F.desc("n_arrivals"), F.asc("stop_id")]).select(*active.columns)


def kpi_export(spark: SparkSession, tables_dir: str, out_dir: str, stop_limit: int = STOP_EXPORT_LIMIT) -> DataFrame:
    """Route schedule, stop activity (5,000 busiest) and route delay KPIs as CSV.

    The delay table is skipped when the store has no delays.
    Returns (file, n_rows).
    """
    t = TransitTables(spark, tables_dir)
    outputs = {
        "route_schedule_kpis": _write(timetable.route_schedule_kpis(t.routes, t.trips), f"{out_dir}/route_schedule_kpis"),
        "stop_activity_kpis": _write(stop_activity_export(t, stop_limit), f"{out_dir}/stop_activity_kpis"),
    }
    if t.has("delays"):
        outputs["delay_kpis_route"] = _write(
            punctuality.route_delay_kpis_via_trips(t.delays, t.trips, t.routes), f"{out_dir}/delay_kpis_route"
        )
    return exported_row_counts(spark, outputs, label="file")


def run_kpi_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_export(spark, tables_dir, new_work_path(spark, "kpi_export"))


def punctuality_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Route delay KPIs with impact, and hourly KPIs, written as CSV."""
    t = TransitTables(spark, tables_dir)
    delays = _summed(t.delays)
    path, schema = _write(punctuality.route_delay_kpis(delays, t.routes), f"{out_dir}/route_delay_kpis")
    _write(punctuality.hour_delay_kpis(delays), f"{out_dir}/hour_delay_kpis")
    return read_csv(spark, path, schema)


def run_punctuality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuality_report(spark, tables_dir, new_work_path(spark, "punctuality_report"))


PRIORITIZED_COLUMNS = [
    "route_id", "route_short_name", "route_long_name", "route_type", "n_trips", "n_events", "avg_delay_min",
    "share_over_5min", "share_on_time_or_early", "impact_score", "priority_score",
]


def route_prioritization_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """All scheduled routes ranked by priority, written in rank order."""
    t = TransitTables(spark, tables_dir)
    ranked = scoring.route_priority(t.routes, t.trips, t.delays_or_empty()).orderBy("rank").select(*PRIORITIZED_COLUMNS)
    path, schema = _write(ranked, f"{out_dir}/prioritized_routes")
    return read_csv(spark, path, schema)


def run_route_prioritization_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_prioritization_report(spark, tables_dir, new_work_path(spark, "route_prioritization_report"))


HOTSPOT_EXPORT_COLUMNS = [
    "stop_id", "stop_name", "stop_lat", "stop_lon", "n_arrivals", "n_delay_events", "avg_delay_min",
    "share_over_5min", "share_on_time_or_early", "impact_score", "hotspot_score",
]


def stop_hotspot_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Every stop with arrivals ranked by hotspot score, written in rank order."""
    t = TransitTables(spark, tables_dir)
    ranked = scoring.stop_hotspots(t.stops, t.stop_times, t.delays_or_empty()).orderBy("rank").select(*HOTSPOT_EXPORT_COLUMNS)
    path, schema = _write(ranked, f"{out_dir}/stop_hotspot_kpis")
    return read_csv(spark, path, schema)


def run_stop_hotspot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stop_hotspot_report(spark, tables_dir, new_work_path(spark, "stop_hotspot_report"))


def scenario_report(spark: SparkSession, tables_dir: str, out_dir: str, top_n: int = 10, factor: float = 0.5) -> DataFrame:
    """Per-route and summary what-if tables as CSV; returns the summary."""
    t = TransitTables(spark, tables_dir)
    delays = _summed(t.delays_or_empty())
    _write(scenario.scenario_routes(t.routes, t.trips, delays, top_n, factor), f"{out_dir}/scenario_routes_delay")
    path, schema = _write(scenario.scenario_summary(t.routes, t.trips, delays, top_n, factor), f"{out_dir}/scenario_summary")
    return read_csv(spark, path, schema)


def run_scenario_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenario_report(spark, tables_dir, new_work_path(spark, "scenario_report"))


def feed_report(spark: SparkSession, feed: str, store: str, delay_file: str | None = None) -> DataFrame:
    """Store a feed (and a delay file when given), then report on it.

    Rows are (section, subject, metric, value): network counts, headway
    statistics per route over every scheduled call, and the network delay
    measures when delay events exist.
    """
    ingest_feed(spark, feed, store).collect()
    t = TransitTables(spark, store)
    if delay_file is not None:
        ingest_delays(spark, delay_file, store, t.trips)
        t = TransitTables(spark, store)
    network = timetable.network_counts(t.routes, t.trips, t.stops).select(
        F.lit("network").alias("section"), F.lit(None).cast("string").alias("subject"), "metric",
        F.col("value").cast("double").alias("value"),
    )
    stats = timetable.headway_stats(t.stop_times, t.trips)
    metrics = [c for c in stats.columns if c != "route_id"]
    headway = stats.select(
        F.lit("headway").alias("section"), F.col("route_id").alias("subject"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])),
    )
    out = network.unionByName(headway)
    if t.has("delays"):
        kpis = punctuality.delay_kpis(t.delays)
        delay = kpis.select(
            F.lit("delay").alias("section"), F.lit(None).cast("string").alias("subject"),
            F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in kpis.columns])),
        )
        out = out.unionByName(delay)
    return out


REFRESH_OUTPUTS = (
    "route_schedule_kpis", "stop_activity_kpis", "delay_kpis_route", "route_delay_kpis", "hour_delay_kpis",
    "prioritized_routes", "stop_hotspot_kpis", "scenario_routes_delay", "scenario_summary",
)


def end_to_end_refresh(spark: SparkSession, feed: str, delay_file: str, root: str) -> DataFrame:
    """Rebuild the stored tables and all nine KPI exports from new inputs.

    Everything is written into a fresh run folder (store and exports) which is
    published only when complete, so readers never see partial or mixed
    outputs and a rerun after a stop simply publishes a new complete run.
    Returns (output, n_rows) of the published run.
    """
    run = new_run_folder(root)
    store, out = f"{run}/store", f"{run}/exports"
    ingest_feed(spark, feed, store).collect()
    t = TransitTables(spark, store)
    delays = _summed(ingest_delays(spark, delay_file, store, t.trips))
    tables = {
        "route_schedule_kpis": timetable.route_schedule_kpis(t.routes, t.trips),
        "stop_activity_kpis": stop_activity_export(t),
        "delay_kpis_route": punctuality.route_delay_kpis_via_trips(delays, t.trips, t.routes),
        "route_delay_kpis": punctuality.route_delay_kpis(delays, t.routes),
        "hour_delay_kpis": punctuality.hour_delay_kpis(delays),
        "prioritized_routes": scoring.route_priority(t.routes, t.trips, delays).orderBy("rank").select(*PRIORITIZED_COLUMNS),
        "stop_hotspot_kpis": scoring.stop_hotspots(t.stops, t.stop_times, delays).orderBy("rank").select(*HOTSPOT_EXPORT_COLUMNS),
        "scenario_routes_delay": scenario.scenario_routes(t.routes, t.trips, delays),
        "scenario_summary": scenario.scenario_summary(t.routes, t.trips, delays),
    }
    outputs = write_exports(tables, out)
    publish(spark, root, run)
    return exported_row_counts(spark, outputs, label="output")


def publish_management_outputs(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Export what the management view shows, from one pass over the delays, and publish it when complete."""
    t = TransitTables(spark, tables_dir)
    delays, run = _summed(t.delays_or_empty()), new_run_folder(root)
    tables = {
        "prioritized_routes": scoring.route_priority(t.routes, t.trips, delays).orderBy("rank").select(*PRIORITIZED_COLUMNS),
        "stop_hotspot_kpis": scoring.stop_hotspots(t.stops, t.stop_times, delays).orderBy("rank").select(*HOTSPOT_EXPORT_COLUMNS),
        "scenario_summary": scenario.scenario_summary(t.routes, t.trips, delays),
    }
    write_exports(tables, f"{run}/exports")
    publish(spark, root, run)


def management_summary(spark: SparkSession, root: str) -> DataFrame:
    """The what-if totals, all ranked routes and all ranked stops in one long table.

    Reads the outputs last published below ``root`` (by ``end_to_end_refresh`` or
    ``publish_management_outputs``) and no stored table.  Rows are
    (section, rank, subject, metric, value).
    """
    run = current_run_folder(spark, root)
    if run is None:
        raise FileNotFoundError(f"nothing is published below {root}")
    summary, routes, stops = (read_export(spark, f"{run}/exports", name) for name in ("scenario_summary", "prioritized_routes", "stop_hotspot_kpis"))
    totals = summary.select(
        F.lit("scenario").alias("section"), F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("subject"), "metric", "value",
    )
    ranked_routes = with_rank(routes, [F.desc("priority_score"), F.asc("route_id")]).select(
        F.lit("route_priority").alias("section"), "rank",
        F.coalesce("route_short_name", "route_id").alias("subject"),
        F.lit("priority_score").alias("metric"), F.col("priority_score").alias("value"),
    )
    ranked_stops = with_rank(stops, [F.desc("hotspot_score"), F.asc("stop_id")]).select(
        F.lit("stop_hotspot").alias("section"), "rank", F.col("stop_name").alias("subject"),
        F.lit("hotspot_score").alias("metric"), F.col("hotspot_score").alias("value"),
    )
    return totals.unionByName(ranked_routes).unionByName(ranked_stops)


def run_management_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_path(spark, "management_summary")
    publish_management_outputs(spark, tables_dir, root)
    return management_summary(spark, root)

"""Exports: rerun safety of the full refresh, capped stop export, validation tables."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from delayscope.plans.quality import write_checked
from delayscope.plans.reports import REFRESH_OUTPUTS, end_to_end_refresh, kpi_export, management_summary, publish_management_outputs
from delayscope.operators.quality import delay_validation
from delayscope.sources.export import CSV_OPTIONS, exports, read_csv, read_export
from delayscope.sources.publish import current_run_folder
from delayscope.sources.tables import FEED_TABLES, TransitTables


def write_feed(spark, tables_dir: str, feed: str) -> None:
    for name in FEED_TABLES:
        df = spark.read.parquet(f"{tables_dir}/{name}.parquet")
        df.select(*[F.col(c).cast("string") for c in df.columns]).write.options(**CSV_OPTIONS).csv(f"{feed}/{name}.txt")


def test_refresh_reruns_to_the_same_outputs(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    feed, delay_file, root = f"{scratch}/feed", f"{scratch}/delays", f"{scratch}/published"
    write_feed(spark, tables, feed)
    spark.read.parquet(f"{tables}/delays.parquet").write.options(**CSV_OPTIONS).csv(delay_file)
    first = {r.output: r.n_rows for r in end_to_end_refresh(spark, feed, delay_file, root).collect()}
    first_run = current_run_folder(spark, root)
    assert set(first) == set(REFRESH_OUTPUTS)
    # A run stopped midway leaves an unpublished folder that nobody reads.
    os.makedirs(f"{root}/run-stopped/exports/route_schedule_kpis")
    second = {r.output: r.n_rows for r in end_to_end_refresh(spark, feed, delay_file, root).collect()}
    second_run = current_run_folder(spark, root)
    assert first == second and first_run != second_run
    for name in ("prioritized_routes", "scenario_summary"):
        a = read_csv(spark, f"{first_run}/exports/{name}").collect()
        b = read_csv(spark, f"{second_run}/exports/{name}").collect()
        assert sorted(a) == sorted(b)


def test_kpi_export_caps_stop_activity(spark, data_root, scratch):
    counts = {r.file: r.n_rows for r in kpi_export(spark, f"{data_root}/odd", f"{scratch}/out", stop_limit=7).collect()}
    assert counts["stop_activity_kpis"] == 7 and counts["route_schedule_kpis"] > 0 and counts["delay_kpis_route"] > 0
    exported = read_csv(spark, f"{scratch}/out/stop_activity_kpis").collect()
    t = TransitTables(spark, f"{data_root}/odd")
    top = t.stop_times.join(t.stops.select("stop_id"), "stop_id").groupBy("stop_id").count().orderBy(F.desc("count"), "stop_id").limit(7)
    assert {r.stop_id for r in exported} == {r.stop_id for r in top.collect()}


def test_validation_writes_valid_and_quarantine(spark, data_root, scratch):
    t = TransitTables(spark, f"{data_root}/odd")
    checked = delay_validation(t.delays, t.trips)
    all_rows = write_checked(checked, f"{scratch}/checked")
    valid = spark.read.parquet(f"{scratch}/checked/outcome=valid")
    quarantine = spark.read.parquet(f"{scratch}/checked/outcome=quarantine")
    assert valid.count() + quarantine.count() == t.delays.count() == all_rows.count()
    assert valid.where(F.col("issue").isNotNull()).count() == 0
    assert quarantine.where(F.col("issue").isNull()).count() == 0
    issues = {r.issue for r in quarantine.select("issue").distinct().collect()}
    assert issues <= {"bad_planned_time", "missing_delay", "unknown_trip", "route_mismatch", "actual_mismatch"}


WRITES_CHECKED_ROWS = """
import sys
from pyspark.sql import functions as F
from delayscope.plans.quality import write_checked
from delayscope.session import build_session
folder = sys.argv[1]
spark = build_session("local[1]", extra_conf={"spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{folder}", "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false"})
write_checked(spark.range(100_000).withColumn("issue", F.when(F.col("id") % 3 == 0, "late")), f"{folder}/checked")
spark.stop()
"""


def test_checked_rows_are_written_without_holding_them(scratch):
    subprocess.run([sys.executable, "-c", WRITES_CHECKED_ROWS, scratch], check=True, timeout=120, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    (log,) = (p for p in Path(scratch).iterdir() if p.is_file() and not p.name.startswith("."))
    events = [json.loads(line) for line in log.read_text().splitlines()]
    tasks = [e["Task Metrics"] for e in events if e["Event"] == "SparkListenerTaskEnd"]
    assert sum(t["Output Metrics"]["Records Written"] for t in tasks) == 100_000
    assert max(t["Peak Execution Memory"] for t in tasks) == 0


def test_management_view_reads_only_published_outputs(spark, data_root, scratch):
    publish_management_outputs(spark, f"{data_root}/odd", f"{scratch}/published")
    run = current_run_folder(spark, f"{scratch}/published")
    view = management_summary(spark, f"{scratch}/published")
    assert view.inputFiles() and not any(f"{data_root}/odd" in f for f in view.inputFiles()) and view.count() > 20
    for name, (rows, schema) in exports(spark, f"{run}/exports").items():
        table = read_export(spark, f"{run}/exports", name)
        assert table.count() == rows and [f.dataType for f in table.schema] == [f.dataType for f in schema]
    with pytest.raises(FileNotFoundError):
        read_export(spark, f"{run}/exports", "other")
    with pytest.raises(FileNotFoundError):
        management_summary(spark, f"{scratch}/elsewhere")

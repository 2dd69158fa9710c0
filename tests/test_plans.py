"""Physical plans: JVM-only expressions, pruned scans, no cross joins."""

from __future__ import annotations

import pytest

from delayscope.functions.measures import summed_events
from delayscope.operators import punctuality
from delayscope.operators import quality as operators
from delayscope.plans import kpis, quality
from delayscope.sources.tables import TransitTables
from tests.compare import assert_same_rows, rows_of


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


CORE_JOBS = [
    kpis.run_route_schedule_kpis, kpis.run_stop_activity, kpis.run_headways, kpis.run_headway_stats,
    kpis.run_route_delay_kpis, kpis.run_route_delay_kpis_via_trips, kpis.run_hour_delay_kpis,
    kpis.run_route_priority, kpis.run_stop_hotspots, kpis.run_scenario_summary, kpis.run_delay_histogram,
    kpis.run_delay_box_stats, kpis.run_profile_columns, kpis.run_headline_findings,
    quality.run_delay_validation, quality.run_observation_coverage, quality.run_trip_delay_summary,
]


@pytest.mark.parametrize("job", CORE_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cross_join(spark, data_root, job):
    plan = executed_plan(job(spark, f"{data_root}/sf0.01"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_repeated_calls_are_found_without_a_table_of_all_rows(spark, data_root):
    t = TransitTables(spark, f"{data_root}/sf0.01")
    plan = executed_plan(operators.stop_times_validation(t.stop_times, t.trips, t.stops))
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "arrival_time" in line]


def test_scans_read_only_needed_columns(spark, data_root):
    plan = executed_plan(kpis.run_hour_delay_kpis(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<planned_arrival:string,delay_min:double>" in plan
    plan = executed_plan(kpis.run_route_schedule_kpis(spark, f"{data_root}/sf0.01"))
    assert "struct<trip_id:string,route_id:string>" in plan and "service_id" not in plan


def test_headways_sort_no_group_of_calls_in_one_window(spark, data_root):
    """The only window of the headway plan runs over distinct seconds, not calls."""
    df = kpis.run_headway_stats(spark, f"{data_root}/sf0.01")
    plan = executed_plan(df)
    assert plan.count("Window [") == 1
    window_input = plan[plan.index("Window ["):]
    assert "Aggregate" in window_input


@pytest.mark.parametrize(
    "job",
    [kpis.run_stop_delay_kpis, kpis.run_route_delay_kpis, kpis.run_stop_activity, quality.run_station_delay_kpis],
    ids=lambda j: j.__name__,
)
def test_event_aggregates_combine_before_the_shuffle(spark, data_root, job):
    """A hot key reaches the exchange as one partial row per task."""
    plan = executed_plan(job(spark, f"{data_root}/sf0.01"))
    assert "partial_count" in plan
    first_exchange = plan.index("Exchange hashpartitioning")
    assert "partial_count" in plan[first_exchange:]


def test_findings_read_the_events_twice(spark, data_root):
    df = kpis.run_headline_findings(spark, f"{data_root}/sf0.01")
    scans = [line for line in df._jdf.queryExecution().sparkPlan().toString().splitlines() if "FileScan" in line and "delays.parquet" in line]
    assert len(scans) == 2


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_summed_events_give_the_same_measures(spark, data_root, tables):
    t = TransitTables(spark, f"{data_root}/{tables}")
    sums = summed_events(t.delays)
    for of in (
        lambda rows: punctuality.route_delay_kpis(rows, t.routes),
        lambda rows: punctuality.route_delay_kpis_via_trips(rows, t.trips, t.routes),
        punctuality.hour_delay_kpis,
        punctuality.stop_delay_kpis,
    ):
        whole, summed = of(t.delays), of(sums)
        assert whole.dtypes == summed.dtypes
        assert_same_rows(rows_of(summed.toPandas(), whole.columns), rows_of(whole.toPandas(), whole.columns))

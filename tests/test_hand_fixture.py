"""Operators on a hand-built timetable with answers worked out by hand."""

from __future__ import annotations

import pytest

from delayscope.operators import findings, punctuality, scenario, scoring, timetable
from tests.fixtures import Feed, by


@pytest.fixture(scope="module")
def feed(spark):
    return Feed(spark)


def test_network_counts(feed):
    got = {r["metric"]: r["value"] for r in timetable.network_counts(feed.routes, feed.trips, feed.stops).collect()}
    assert got == {"routes": 5, "trips": 8, "stops": 4}


def test_route_schedule_kpis(feed):
    got = {k: r["n_trips"] for k, r in by(timetable.route_schedule_kpis(feed.routes, feed.trips), "route_id").items()}
    assert got == {"r1": 4, "r2": 2, "r3": 1, "r4": 1}


def test_stop_activity(feed):
    got = {k: r["n_arrivals"] for k, r in by(timetable.stop_activity(feed.stops, feed.stop_times), "stop_id").items()}
    assert got == {"A": 5, "B": 4, "C": 1}


def test_headway_stats(feed):
    got = by(timetable.headway_stats(feed.stop_times, feed.trips), "route_id")
    assert set(got) == {"r1", "r2"}
    r1, r2 = got["r1"], got["r2"]
    assert (r1.n_headways, r1.avg_headway_min, r1.median_headway_min, r1.min_headway_min, r1.max_headway_min) == (4, 13.75, 12.5, 0.0, 30.0)
    assert (r2.n_headways, r2.avg_headway_min, r2.median_headway_min, r2.min_headway_min, r2.max_headway_min) == (1, 30.0, 30.0, 30.0, 30.0)


def test_headways_rows(feed):
    rows = sorted((r.route_id, r.stop_id, r.trip_id, r.headway_min) for r in timetable.headways(feed.stop_times, feed.trips).collect())
    assert rows == [
        ("r1", "A", "t2", 10.0), ("r1", "A", "t3", 0.0), ("r1", "A", "t4", 30.0), ("r1", "B", "t2", 15.0), ("r2", "B", "t6", 30.0),
    ]


def test_delay_kpis(feed):
    r = punctuality.delay_kpis(feed.delays).first()
    assert r.n_events == 7
    assert r.avg_delay_min == pytest.approx(31 / 7)
    assert r.share_over_5min == pytest.approx(3 / 7)
    assert r.share_on_time_or_early == pytest.approx(3 / 7)


def test_route_delay_kpis(feed):
    got = by(punctuality.route_delay_kpis(feed.delays, feed.routes), "route_id")
    assert [(got["r1"][c]) for c in ("n_events", "avg_delay_min", "share_over_5min", "share_on_time_or_early", "impact_score")] == [4, 6.0, 0.5, 0.25, 24.0]
    assert [(got["r2"][c]) for c in ("n_events", "avg_delay_min", "share_over_5min", "share_on_time_or_early", "impact_score")] == [2, 5.0, 0.5, 0.5, 10.0]
    assert [(got["r3"][c]) for c in ("n_events", "avg_delay_min", "share_over_5min", "share_on_time_or_early", "impact_score")] == [1, -3.0, 0.0, 1.0, 0.0]


def test_route_delay_kpis_named_keeps_only_fully_named_routes(feed):
    assert [r.route_id for r in punctuality.route_delay_kpis_named(feed.delays, feed.routes).collect()] == ["r2"]


def test_hour_delay_kpis(feed):
    got = {r.hour: (r.n_events, r.avg_delay_min, r.share_over_5min) for r in punctuality.hour_delay_kpis(feed.delays).collect()}
    assert got == {0: (1, -3.0, 0.0), 8: (4, 6.0, 0.5), 23: (1, 12.0, 1.0), 24: (1, -2.0, 0.0)}


def test_worst_routes_by_share_breaks_ties_by_id(feed):
    assert [r.route_id for r in punctuality.worst_routes_by_share(feed.delays, feed.routes).orderBy("rank").collect()] == ["r1", "r2", "r3"]


def test_headline_findings(feed):
    got = by(findings.headline_findings(feed.delays, feed.routes), "finding")
    assert (got["worst_route_avg"].label, got["worst_route_avg"].value) == ("S1", 6.0)
    assert (got["worst_route_share"].label, got["worst_route_share"].value) == ("S1", 0.5)
    assert (got["worst_hour"].label, got["worst_hour"].value) == ("23", 12.0)


def test_route_priority(feed):
    got = {k: r.priority_score for k, r in by(scoring.route_priority(feed.routes, feed.trips, feed.delays), "route_id").items()}
    assert got == pytest.approx({"r1": 1.0, "r2": 0.558333333, "r3": 0.075, "r4": 0.075})
    ranks = {k: r["rank"] for k, r in by(scoring.route_priority(feed.routes, feed.trips, feed.delays), "route_id").items()}
    assert ranks == {"r1": 1, "r2": 2, "r3": 3, "r4": 4}


def test_stop_hotspots(feed):
    got = by(scoring.stop_hotspots(feed.stops, feed.stop_times, feed.delays), "stop_id")
    assert (got["B"].impact_score, got["B"].hotspot_score) == pytest.approx((92.0, 0.94))
    assert (got["A"].impact_score, got["A"].hotspot_score) == pytest.approx((55.0, 0.718478), abs=1e-6)
    assert (got["C"].impact_score, got["C"].hotspot_score) == pytest.approx((0.0, 0.06))
    assert [got[s]["rank"] for s in ("B", "A", "C")] == [1, 2, 3]


def test_scenario_summary_top_one(feed):
    got = {r.metric: r.value for r in scenario.scenario_summary(feed.routes, feed.trips, feed.delays, top_n=1).collect()}
    assert got == pytest.approx(
        {"baseline_total_delay_min": 34.0, "scenario_total_delay_min": 22.0, "reduction_delay_min": 12.0, "reduction_pct": 12 / 34}
    )


def test_scenario_by_group_top_one(feed):
    got = {r.is_improved: (r.baseline_total_delay_min, r.scenario_total_delay_min) for r in scenario.scenario_by_group(feed.routes, feed.trips, feed.delays, top_n=1).collect()}
    assert got == {True: (24.0, 12.0), False: (10.0, 10.0)}

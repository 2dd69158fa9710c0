"""Edge cases: empty input, non-positive delays, nulls, unparseable times."""

from __future__ import annotations

import datetime as dt

import pytest

from delayscope.functions.service_time import service_hour, service_seconds
from delayscope.operators import distributions, findings, punctuality, scenario, scoring
from tests.fixtures import DELAY_SCHEMA, DELAYS, Feed, by

D = dt.date(2025, 11, 1)


def test_time_parsing(spark):
    # Made-up clock strings, well-formed and malformed.
    cases = [
        ("08:10:00", 29400, 8), ("7:05:00", 25500, 7), ("25:61:00", 93660, 25), (" 08:10:00", 29400, 8),
        ("08 : 10 : 00", 29400, 8), ("8:00", None, None), ("abc", None, None), ("08-10-00", None, None),
        ("24:00", None, None), ("", None, None), (None, None, None), ("30:00:00", 108000, 30),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select(service_seconds("t").alias("s"), service_hour("t").alias("h")).collect()
    assert [(r.s, r.h) for r in got] == [(c[1], c[2]) for c in cases]


def test_empty_delays(spark):
    feed = Feed(spark, delays=[])
    r = punctuality.delay_kpis(feed.delays).first()
    assert (r.n_events, r.avg_delay_min, r.share_over_5min, r.share_on_time_or_early) == (0, None, None, None)
    pri = by(scoring.route_priority(feed.routes, feed.trips, feed.delays), "route_id")
    assert pri["r1"].priority_score == pytest.approx(0.3) and pri["r4"].priority_score == pytest.approx(0.075)
    summary = {r.metric: r.value for r in scenario.scenario_summary(feed.routes, feed.trips, feed.delays).collect()}
    assert summary == {"baseline_total_delay_min": 0.0, "scenario_total_delay_min": 0.0, "reduction_delay_min": 0.0, "reduction_pct": 0.0}
    found = findings.headline_findings(feed.delays, feed.routes).collect()
    assert len(found) == 3 and all(r.label is None and r.value is None and r.n_events is None for r in found)
    assert distributions.delay_histogram(feed.delays).count() == 0


def test_only_non_positive_delays(spark):
    rows = [(D, "t1", "A", "r1", "08:00:00", "07:59:00", -1.0, "early_departure"), (D, "t5", "B", "r2", "23:50:00", "23:50:00", 0.0, "on_time")]
    feed = Feed(spark, delays=rows)
    pri = by(scoring.route_priority(feed.routes, feed.trips, feed.delays), "route_id")
    assert all(r.norm_impact == 0.0 for r in pri.values())
    summary = {r.metric: r.value for r in scenario.scenario_summary(feed.routes, feed.trips, feed.delays).collect()}
    assert summary["reduction_pct"] == 0.0


def test_null_delays(spark):
    rows = DELAYS + [(D, "t8", "A", "r4", "30:00:00", None, None, None), (D, "t8", "A", "r4", "30:00:00", None, None, None)]
    feed = Feed(spark, delays=rows)
    r = punctuality.delay_kpis(feed.delays).first()
    assert r.n_events == 9 and r.avg_delay_min == pytest.approx(31 / 7) and r.share_over_5min == pytest.approx(3 / 9)
    r4 = by(punctuality.route_delay_kpis(feed.delays, feed.routes), "route_id")["r4"]
    assert (r4.n_events, r4.avg_delay_min, r4.impact_score, r4.share_over_5min) == (2, None, None, 0.0)
    pri = by(scoring.route_priority(feed.routes, feed.trips, feed.delays), "route_id")["r4"]
    assert (pri.avg_delay_min, pri.impact_score) == (0.0, 0.0)
    scen = by(scenario.scenario_routes(feed.routes, feed.trips, feed.delays), "route_id")["r4"]
    assert scen.scenario_total_delay_min is None and scen.baseline_total_delay_min is None


def test_unknown_trip_and_route_mismatch(spark):
    rows = DELAYS + [(D, "tX", "A", "r1", "09:00:00", "09:10:00", 10.0, "congestion"), (D, "t5", "A", "r1", "09:00:00", "09:20:00", 20.0, "congestion")]
    feed = Feed(spark, delays=rows)
    via = by(punctuality.route_delay_kpis_via_trips(feed.delays, feed.trips, feed.routes), "route_id")
    own = by(punctuality.route_delay_kpis(feed.delays, feed.routes), "route_id")
    assert via["r1"].n_delay_events == 4 and via["r2"].n_delay_events == 3
    assert own["r1"].n_events == 6 and own["r2"].n_events == 2


def test_histogram_equal_values_widen(spark):
    rows = [(D, "t1", "A", "r1", "08:00:00", "08:02:00", 2.0, "on_time")] * 3
    feed = Feed(spark, delays=rows)
    bins = distributions.delay_histogram(feed.delays).orderBy("bin").collect()
    assert len(bins) == 40 and bins[0].bin_start == 1.5 and bins[-1].bin_end == pytest.approx(2.5)
    assert sum(b.n_events for b in bins) == 3


def test_histogram_edges_and_totals(spark):
    values = [-5.0, -1.0, 0.0, 0.5, 3.0, 7.25, 20.0, 20.0, None]
    rows = [(D, "t1", "A", "r1", "08:00:00", None, v, "on_time") for v in values]
    bins = distributions.delay_histogram(Feed(spark, delays=rows).delays).orderBy("bin").collect()
    assert sum(b.n_events for b in bins) == 8
    assert bins[0].n_events == 1 and bins[-1].n_events == 2
    for v in values[:-1]:
        hit = [b for b in bins if b.bin_start <= v < b.bin_end or (b.bin == 40 and v == b.bin_end)]
        assert len(hit) >= 1


def test_box_stats_against_numpy(spark):
    import numpy as np

    values = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 6.0, 40.0, -30.0]
    rows = [(D, "t1", "A", "r1", "08:00:00", None, v, "congestion") for v in values] + [(D, "t1", "A", "r1", "08:00:00", None, 9.0, None)]
    got = distributions.delay_box_stats(Feed(spark, delays=rows).delays).first()
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    iqr = q3 - q1
    low = min(v for v in values if v >= q1 - 1.5 * iqr)
    high = max(v for v in values if v <= q3 + 1.5 * iqr)
    outliers = sum(1 for v in values if v < low or v > high)
    assert (got.reason, got.n_events) == ("congestion", 9)
    assert (got.q1, got.median, got.q3, got.whisker_low, got.whisker_high, got.n_outliers) == pytest.approx((q1, med, q3, low, high, outliers))


def test_priority_and_scenario_worked_example(spark):
    """One route with 4 events of mean 1.0 and 56 trips, the busiest with 3,112."""
    routes = spark.createDataFrame([("a", "A", "Long", 3), ("b", "B", None, 3)], "route_id string, route_short_name string, route_long_name string, route_type int")
    trips = spark.createDataFrame([(f"a{i}", "a") for i in range(56)] + [(f"b{i}", "b") for i in range(3112)], "trip_id string, route_id string")
    rows = [(D, "a0", "S", "a", "08:00:00", None, d, "x") for d in (0.0, 1.0, 1.0, 2.0)]
    delays = spark.createDataFrame(rows, DELAY_SCHEMA)
    pri = by(scoring.route_priority(routes, trips, delays), "route_id")
    assert pri["a"].priority_score == pytest.approx(0.5 + 0.3 * 56 / 3112) and pri["b"].priority_score == pytest.approx(0.3)
    summary = {r.metric: r.value for r in scenario.scenario_summary(routes, trips, delays).collect()}
    assert summary == pytest.approx({"baseline_total_delay_min": 4.0, "scenario_total_delay_min": 2.0, "reduction_delay_min": 2.0, "reduction_pct": 0.5})
    assert by(scenario.scenario_routes(routes, trips, delays), "route_id")["a"].scenario_avg_delay_min == pytest.approx(0.5)


def test_strict_times_fail_and_lenient_times_drop(spark):
    st = spark.createDataFrame([("t1", "A", "08:00:00"), ("t2", "A", "abc"), ("t3", "A", None)], "trip_id string, stop_id string, arrival_time string")
    trips = spark.createDataFrame([("t1", "r1"), ("t2", "r1"), ("t3", "r1")], "trip_id string, route_id string")
    from delayscope.operators import timetable

    assert timetable.headways(st, trips).count() == 0
    with pytest.raises(Exception, match="unparseable service-day time: abc"):
        timetable.headways(st, trips, strict=True).collect()
    ok = spark.createDataFrame([("t1", "A", "08:00:00"), ("t3", "A", None)], "trip_id string, stop_id string, arrival_time string")
    assert timetable.headways(ok, trips, strict=True).count() == 0


def test_drop_unnamed_reproduces_named_variant(spark):
    feed = Feed(spark)
    got = [r.route_id for r in punctuality.route_delay_kpis(feed.delays, feed.routes, drop_unnamed=True).collect()]
    assert got == ["r2"]


def test_time_parsing_matches_python_on_random_text(spark):
    import random
    import re

    rng = random.Random(11)
    alphabet = "0123456789:  \t" + "ab-."
    samples = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(1500)]
    samples += [f"{rng.randint(0, 40)}:{rng.randint(0, 70):02d}:{rng.randint(0, 70):02d}" for _ in range(500)]
    pattern = re.compile(r"\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*", re.ASCII)

    def expected(text):
        m = pattern.fullmatch(text)
        if not m:
            return (None, None)
        h, mi, s = (int(g) for g in m.groups())
        return (h * 3600 + mi * 60 + s, h)

    df = spark.createDataFrame([(i, t) for i, t in enumerate(samples)], "i int, t string")
    got = {r.i: (r.s, r.h) for r in df.select("i", service_seconds("t").alias("s"), service_hour("t").alias("h")).collect()}
    assert [got[i] for i in range(len(samples))] == [expected(t) for t in samples]

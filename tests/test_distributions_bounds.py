"""Profiles against pandas; approximate operators against their error bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from delayscope.operators import distributions, punctuality
from delayscope.plans import reports, sql
from delayscope.sources.tables import TransitTables


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return TransitTables(spark, f"{data_root}/odd")


def test_profile_columns_against_pandas(spark, odd):
    enriched = punctuality.enrich_delays(odd.delays, odd.routes)
    got = {r.column: r for r in distributions.profile_columns(enriched).collect()}
    pdf = enriched.toPandas()
    assert list(got) == list(enriched.columns) or set(got) == set(enriched.columns)
    for col in ("trip_id", "stop_id", "route_id", "reason", "route_short_name", "planned_arrival"):
        s = pdf[col].dropna()
        counts = s.value_counts()
        top_freq = counts.max() if len(counts) else None
        top = min(v for v, c in counts.items() if c == top_freq) if len(counts) else None
        r = got[col]
        assert (r["count"], r.unique, r.top, r.freq) == (len(s), s.nunique(), top, top_freq), col
    for col in ("delay_min", "route_type"):
        s = pdf[col].dropna().astype(float)
        r = got[col]
        assert r["count"] == len(s)
        assert (r.mean, r.std, r.min, r.max) == pytest.approx((s.mean(), s.std(), s.min(), s.max()))
        assert (r.q25, r.q50, r.q75) == pytest.approx(tuple(np.percentile(s, [25, 50, 75])))
    r = got["service_date"]
    assert (r["count"], r.min_text, r.max_text) == (pdf.service_date.notna().sum(), str(pdf.service_date.min()), str(pdf.service_date.max()))


def test_approx_quantiles_rank_error(spark, odd):
    got = {r.route_id: r for r in distributions.approx_route_delay_quantiles(odd.delays).collect()}
    values = odd.delays.where(F.col("delay_min").isNotNull()).toPandas().groupby("route_id", dropna=False)["delay_min"]
    for route, s in values:
        key = None if (isinstance(route, float) and math.isnan(route)) else route
        r = got[key]
        v = np.sort(s.to_numpy())
        n = len(v)
        assert r.n_delays == n
        for q, x in ((0.5, r.approx_p50), (0.9, r.approx_p90)):
            assert x in set(v)
            assert (v < x).sum() <= q * n + 0.01 * n
            assert (v <= x).sum() >= q * n - 0.01 * n


def test_approx_distinct_within_five_percent(spark, odd):
    got = distributions.approx_distinct_observed_trips(odd.delays).collect()
    exact = {r.service_date: r for r in odd.delays.groupBy("service_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("trip_id").alias("t"), F.count_distinct("stop_id").alias("s")).collect()}
    for r in got:
        e = exact[r.service_date]
        assert r.n_rows == e.n
        assert abs(r.approx_trips - e.t) <= 0.05 * e.t and abs(r.approx_stops - e.s) <= 0.05 * e.s


def test_approx_top_severe_stops_bounds(spark, odd):
    got = distributions.approx_top_severe_stops(odd.delays).orderBy("rank").collect()
    severe = odd.delays.where(F.col("delay_min") > 5)
    n = severe.count()
    exact = {r.stop_id: r["count"] for r in severe.groupBy("stop_id").count().collect()}
    assert len(got) == min(20, len(exact))
    for r in got:
        assert exact[r.stop_id] <= r.approx_count <= exact[r.stop_id] + 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    listed = {r.stop_id for r in got}
    assert all(s in listed for s, c in exact.items() if c > twentieth + 0.001 * n)


def test_run_sql_binds_parameters(spark, data_root):
    tables = f"{data_root}/odd"
    got = sql.run_sql(spark, tables, "SELECT count(*) AS n FROM delays WHERE delay_min > :limit", {"limit": 5}).first().n
    expected = TransitTables(spark, tables).delays.where(F.col("delay_min") > 5).count()
    assert got == expected
    modes = {r.route_type: r.n_events for r in sql.run_mode_punctuality_sql(spark, tables).collect()}
    assert sum(modes.values()) == TransitTables(spark, tables).delays.count()


def test_management_summary_collects_the_exports(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    reports.publish_management_outputs(spark, tables, scratch)
    rows = reports.management_summary(spark, scratch).collect()
    sections = pd.Series([r.section for r in rows]).value_counts().to_dict()
    t = TransitTables(spark, tables)
    n_routes = t.trips.join(t.routes, "route_id").select("route_id").distinct().count()
    n_stops = t.stop_times.join(t.stops, "stop_id").select("stop_id").distinct().count()
    assert sections == {"scenario": 4, "route_priority": n_routes, "stop_hotspot": n_stops}
    for section, n in (("route_priority", n_routes), ("stop_hotspot", n_stops)):
        assert sorted(r["rank"] for r in rows if r.section == section) == list(range(1, n + 1))


def test_profile_is_the_same_with_columns_fixed_by_another(spark):
    # Made-up rows: "b" follows "a" but for one row, and both have nulls and ties.
    rows = [("x", "1", "p"), ("x", "1", "q"), ("y", "2", "q"), ("y", "1", None), (None, "2", "p"), ("z", None, "p")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    plain = {r.column: r for r in distributions.profile_columns(df).collect()}
    assert {r.column: r for r in distributions.profile_columns(df, {"a": ["b"]}).collect()} == plain
    assert [tuple(plain[c][1:5]) for c in "abc"] == [(5, 3, "x", 2), (5, 2, "1", 3), (5, 2, "p", 3)]

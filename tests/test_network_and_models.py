"""Stop network jobs against plain-Python graph search; model quality."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from delayscope.operators import models, network
from delayscope.sources.tables import TransitTables


def python_components(rows):
    by_trip = defaultdict(dict)
    nodes = set()
    for trip, seq, stop in rows:
        by_trip[trip][seq] = stop
        nodes.add(stop)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for calls in by_trip.values():
        ordered = [calls[k] for k in sorted(calls)]
        for a, b in zip(ordered, ordered[1:]):
            if a != b:
                parent[find(a)] = find(b)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    return {n: (min(ms), len(ms)) for ms in members.values() for n in ms}


def python_reachability(rows, source):
    by_trip = defaultdict(list)
    for trip, seq, stop in set(rows):
        by_trip[trip].append((seq, stop))
    level = {source: 0}
    frontier = deque([source])
    while frontier:
        nxt = []
        reached_now = set(frontier)
        frontier = deque()
        for calls in by_trip.values():
            calls.sort()
            board = next((i for i, (_, s) in enumerate(calls) if s in reached_now), None)
            if board is None:
                continue
            for _, s in calls[board + 1:]:
                if s not in level:
                    nxt.append(s)
        k = max(level.values()) + 1
        for s in set(nxt):
            level[s] = k
            frontier.append(s)
    return level


def small_network(spark):
    # Made-up trips: two separate lines, a loop, a repeated row and an unknown stop.
    rows = [
        ("a", 1, "S1"), ("a", 2, "S2"), ("a", 3, "S3"), ("a", 3, "S3"),
        ("b", 1, "S3"), ("b", 5, "S4"), ("b", 10, "S5"),
        ("c", 1, "S5"), ("c", 2, "S6"), ("c", 3, "S5"),
        ("d", 1, "X1"), ("d", 2, "X2"), ("e", 1, "X2"), ("e", 2, "X3"),
        ("f", 1, "S6"), ("f", 2, "S6"),
        ("g", 1, "Y1"),
    ]
    return rows, spark.createDataFrame(rows, "trip_id string, stop_sequence int, stop_id string")


def test_components_match_union_find(spark):
    rows, st = small_network(spark)
    got = {r.stop_id: (r.component_id, r.component_size) for r in network.stop_network_components(st).collect()}
    assert got == python_components(rows)


def test_reachability_matches_search(spark):
    rows, st = small_network(spark)
    got = {r.stop_id: r.min_boardings for r in network.stop_reachability(st, "S1").collect()}
    assert got == python_reachability(rows, "S1")
    assert got == {"S1": 0, "S2": 1, "S3": 1, "S4": 2, "S5": 2, "S6": 3}


def test_network_on_odd_tables(spark, data_root):
    st = TransitTables(spark, f"{data_root}/odd").stop_times
    rows = [(r.trip_id, r.stop_sequence, r.stop_id) for r in st.select("trip_id", "stop_sequence", "stop_id").collect()]
    comps = {r.stop_id: (r.component_id, r.component_size) for r in network.stop_network_components(st).collect()}
    assert comps == python_components(rows)
    reach = {r.stop_id: r.min_boardings for r in network.stop_reachability(st, "003000000001").collect()}
    assert reach == python_reachability(rows, "003000000001")


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_models_beat_route_baselines(spark, data_root, dataset):
    delays = TransitTables(spark, f"{data_root}/{dataset}").delays
    keys = ["service_date", "trip_id", "stop_id"]
    base = models.route_baseline_scores(delays)
    p = models.severe_delay_classifier(delays)
    r = models.delay_minutes_regressor(delays)
    joined = base.join(p, keys).join(r, keys).withColumn("label", (F.col("delay_min") > 5).cast("double")).cache()
    assert joined.count() == base.count() == p.count() == r.count()
    assert joined.where((F.col("p_severe") < 0) | (F.col("p_severe") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p_severe").evaluate(joined)
    auc_base = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="baseline_p").evaluate(joined)
    assert auc >= auc_base - 0.01
    errors = joined.agg(
        F.avg(F.abs(F.col("delay_min") - F.col("predicted_delay_min"))).alias("model"),
        F.avg(F.abs(F.col("delay_min") - F.col("baseline_median"))).alias("base"),
    ).first()
    assert errors.model <= errors.base + 1e-12
    again = models.severe_delay_classifier(delays)
    assert again.exceptAll(p).count() == 0


def test_classifier_scores_after_an_observed_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    # Made-up arrivals: route A is late, route B on time.
    delays = spark.range(112).selectExpr(
        "date_add(date '2025-11-03', cast(id div 4 as int)) AS service_date", "concat('t', id) AS trip_id", "'S1' AS stop_id",
        "if(id % 2 = 0, 'A', 'B') AS route_id", "'08:00:00' AS planned_arrival", "'08:00:00' AS actual_arrival",
        "if(id % 2 = 0, 9.0D, 0.0D) AS delay_min", "'on_time' AS reason", "timestamp '2025-12-01 00:00:00' AS recorded_at",
    )
    scores = {r.trip_id: r.p_severe for r in models.severe_delay_classifier(delays, max_iter=5).collect()}
    assert len(scores) == 28
    assert all((p > 0.5) == (int(trip[1:]) % 2 == 0) for trip, p in scores.items())

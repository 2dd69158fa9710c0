"""Distributed ranking and skew-safe headways against brute force."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from delayscope.functions.ranking import top_k, with_rank
from delayscope.operators import timetable


def test_with_rank_matches_sorted_positions(spark):
    rng = random.Random(7)
    rows = [(f"id{i:04d}", float(rng.randint(0, 20))) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, score double").repartition(7)
    ranked = with_rank(df, [F.desc("score"), F.asc("id")]).collect()
    expected = {rid: pos + 1 for pos, (rid, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert {r.id: r["rank"] for r in ranked} == expected


def test_top_k_is_prefix_of_rank(spark):
    rows = [(f"id{i:03d}", i % 9) for i in range(100)]
    df = spark.createDataFrame(rows, "id string, n int")
    got = [(r.id, r["rank"]) for r in top_k(df, 5, [F.desc("n"), F.asc("id")]).orderBy("rank").collect()]
    assert got == [("id008", 1), ("id017", 2), ("id026", 3), ("id035", 4), ("id044", 5)]


def brute_headways(stop_times: pd.DataFrame, trips: pd.DataFrame) -> pd.DataFrame:
    calls = stop_times.merge(trips, on="trip_id")
    parts = calls["arrival_time"].str.extract(r"^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$")
    calls["arrival_sec"] = parts[0].astype(float) * 3600 + parts[1].astype(float) * 60 + parts[2].astype(float)
    calls = calls.dropna(subset=["arrival_sec"]).sort_values(["route_id", "stop_id", "arrival_sec", "trip_id", "arrival_time"], kind="mergesort")
    calls["headway_min"] = calls.groupby(["route_id", "stop_id"])["arrival_sec"].diff() / 60.0
    return calls.dropna(subset=["headway_min"])


def test_headways_with_hot_group_and_copies(spark):
    rng = random.Random(3)
    # Made-up timetable: one hot (route, stop) with many equal times and exact copies.
    st = []
    for i in range(400):
        st.append((f"t{i % 40:02d}", "HUB", f"{8 + (i % 5)}:{(i * 7) % 60:02d}:00"))
    st += [("t00", "HUB", "08:00:00")] * 50
    st += [(f"t{i:02d}", f"S{i % 3}", f"{rng.randint(5, 26)}:{rng.randint(0, 59):02d}:00") for i in range(40)]
    st += [("t01", "S1", "bad"), ("t02", "S1", None), ("tZZ", "S1", "09:00:00")]
    trips = [(f"t{i:02d}", "R1" if i < 30 else "R2") for i in range(40)]
    st_df = spark.createDataFrame(st, "trip_id string, stop_id string, arrival_time string").repartition(5)
    tr_df = spark.createDataFrame(trips, "trip_id string, route_id string")
    expected = brute_headways(pd.DataFrame(st, columns=["trip_id", "stop_id", "arrival_time"]), pd.DataFrame(trips, columns=["trip_id", "route_id"]))

    got = timetable.headways(st_df, tr_df).toPandas()
    key = ["route_id", "stop_id", "trip_id", "arrival_time", "headway_min"]
    assert sorted(map(tuple, got[key].values.tolist())) == sorted(map(tuple, expected[key].values.tolist()))

    stats = timetable.headway_stats(st_df, tr_df).toPandas().set_index("route_id").sort_index()
    grouped = expected.groupby("route_id")["headway_min"]
    assert stats["n_headways"].tolist() == grouped.count().tolist()
    assert stats["avg_headway_min"].tolist() == pytest.approx(grouped.mean().tolist())
    assert stats["median_headway_min"].tolist() == pytest.approx(grouped.median().tolist())
    assert stats["min_headway_min"].tolist() == pytest.approx(grouped.min().tolist())
    assert stats["max_headway_min"].tolist() == pytest.approx(grouped.max().tolist())

    reg = timetable.headway_regularity(st_df, tr_df).toPandas().set_index(["route_id", "stop_id"]).sort_index()
    g2 = expected.groupby(["route_id", "stop_id"])["headway_min"]
    assert reg["n_headways"].tolist() == g2.count().tolist()
    assert reg["std_headway_min"].fillna(-1).tolist() == pytest.approx(g2.std().fillna(-1).tolist())

"""Streaming jobs end equal to their batch answers, across restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from delayscope.sources.tables import DELAYS_SCHEMA, TransitTables
from delayscope.streaming.corrections import update_totals
from tests.compare import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return TransitTables(spark, f"{data_root}/odd")


def land(df, path: str, files: int) -> None:
    """Append ``df`` to a landing folder as ``files`` files in recording order."""
    df.repartitionByRange(files, "recorded_at").write.mode("append").parquet(path)


def same(actual_df, expected_df, label):
    cols = expected_df.columns
    assert_same_rows(rows_of(actual_df.select(*cols).toPandas(), cols), rows_of(expected_df.toPandas(), cols), 1e-9, label)


def test_corrections_replace_what_their_call_counted(spark, scratch):
    # Made-up events: a correction moves a call to another route, one comes late, one is sent twice.
    day, schema = dt.date(2025, 11, 3), DELAYS_SCHEMA

    def event(trip, route, delay, minute, planned="08:00:00"):
        return (day, trip, "A", route, planned, None, delay, None, dt.datetime(2025, 11, 3, 8, minute))

    def measures(*batches):
        for number, rows in batches:
            update_totals(spark.createDataFrame(rows, schema), number, root)
        folder = sorted(os.listdir(f"{root}/totals"))[-1]
        return {(r.level, r.id): (r._n, r._n_delay, r._sum_delay, r._n_severe, r._n_on_time) for r in spark.read.parquet(f"{root}/totals/{folder}").collect()}

    root = f"{scratch}/live"
    got = measures((0, [event("t1", "r1", 6.0, 10), event("t2", "r1", None, 10, " 9:00:00")]))
    assert got == {("route", "r1"): (2, 1, 6.0, 1, 0), ("stop", "A"): (2, 1, 6.0, 1, 0), ("hour", "8"): (1, 1, 6.0, 1, 0), ("hour", "9"): (1, 0, 0.0, 0, 0)}
    correction = [event("t1", "r2", -1.0, 20), event("t1", "r1", 6.0, 10), event("t2", "r1", 3.0, 5, " 9:00:00")]
    got = measures((1, correction))
    assert got[("route", "r1")] == (1, 0, 0.0, 0, 0) and got[("route", "r2")] == (1, 1, -1.0, 0, 1) and got[("stop", "A")] == (2, 1, -1.0, 0, 1)
    assert measures((1, correction)) == got  # the batch runs again after a stop
    got = measures((2, [event("t2", "r2", 2.0, 30, "x")]), (3, correction))
    assert ("route", "r1") not in got and ("hour", "9") not in got and got[("route", "r2")] == (2, 2, 1.0, 0, 1) and got[("hour", None)] == (1, 1, 2.0, 0, 0)

"""Helpers that compare a Spark result with a DuckDB statement or rows."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("routes", "trips", "stops", "stop_times", "calendar", "calendar_dates", "delays")


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    def one(v):
        if v is None:
            return (0, 0.0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, round(float(v), 6), "")
        return (2, 0.0, str(v))

    return tuple(one(v) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (bool,)) or isinstance(b, (bool,)):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in pdf[columns].itertuples(index=False, name=None)]


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-9, label: str = "") -> None:
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(a_sorted, e_sorted)):
        ok = len(a) == len(e) and all(_close(x, y, tol) for x, y in zip(a, e))
        assert ok, f"{label}: row {i} differs:\n  spark  {a}\n  duckdb {e}"


def assert_matches_sql(df, con: duckdb.DuckDBPyConnection, sql: str, ignore: tuple[str, ...] = (), tol: float = 1e-9, label: str = "") -> None:
    expected = con.execute(sql).df()
    cols = [c for c in expected.columns if c not in ignore]
    assert [c for c in df.columns if c not in ignore] == cols, f"{label}: columns {df.columns} vs {list(expected.columns)}"
    actual = df.select(*cols).toPandas()
    assert_same_rows(rows_of(actual, cols), rows_of(expected, cols), tol, label)

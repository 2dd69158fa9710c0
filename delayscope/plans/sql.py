"""Caller SQL over the stored feed and delay tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from delayscope.sources.tables import FEED_TABLES, TransitTables

STORED_TABLES = (*FEED_TABLES, "delays")

# Delay events, mean delay and severe share per transport mode.
MODE_PUNCTUALITY_SQL = """
SELECT r.route_type,
       count(*) AS n_events,
       avg(d.delay_min) AS avg_delay_min,
       try_divide(count_if(d.delay_min > 5), count(*)) AS share_over_5min
FROM delays d
LEFT JOIN routes r ON r.route_id = d.route_id
GROUP BY r.route_type
"""


def register_tables(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register every stored table present as a temporary view of its name."""
    t = TransitTables(spark, tables_dir)
    names = []
    for name in STORED_TABLES:
        if t.has(name):
            t.table(name).createOrReplaceTempView(name)
            names.append(name)
    return names


def run_sql(spark: SparkSession, tables_dir: str, sql: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run Spark SQL (named ``:param`` markers bound from ``args``) over the store."""
    register_tables(spark, tables_dir)
    return spark.sql(sql, args=args or None)


def run_mode_punctuality_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_sql(spark, tables_dir, MODE_PUNCTUALITY_SQL)

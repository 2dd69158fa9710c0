"""Stored transit tables.

A store is a folder with one Parquet table per name (``routes.parquet``,
``delays.parquet``, ...), or one whose tables were loaded as snapshots (see
``snapshots``).  Tables are read lazily, so Catalyst prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from delayscope.sources.snapshots import snapshot_tables

FEED_TABLES = ("routes", "trips", "stops", "stop_times", "calendar", "calendar_dates")
REQUIRED_FEED_TABLES = ("routes", "trips", "stops", "stop_times")
OPTIONAL_FEED_TABLES = ("calendar", "calendar_dates")

# Column types of the known feed columns; unknown columns stay strings.
FEED_TYPES: dict[str, dict[str, T.DataType]] = {
    "routes": {"route_type": T.IntegerType()},
    "stops": {"stop_lat": T.DoubleType(), "stop_lon": T.DoubleType(), "location_type": T.IntegerType()},
    "trips": {"direction_id": T.IntegerType()},
    "stop_times": {"stop_sequence": T.IntegerType(), "pickup_type": T.IntegerType(), "drop_off_type": T.IntegerType()},
    "calendar": {d: T.IntegerType() for d in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")},
    "calendar_dates": {"exception_type": T.IntegerType()},
}

DELAYS_SCHEMA = T.StructType(
    [
        T.StructField("service_date", T.DateType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("planned_arrival", T.StringType()),
        T.StructField("actual_arrival", T.StringType()),
        T.StructField("delay_min", T.DoubleType()),
        T.StructField("reason", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)
DELAY_COLUMNS = tuple(f.name for f in DELAYS_SCHEMA.fields)


def table_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below a folder; none if it does not exist."""
    if not _exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in fs.listStatus(hpath)]


@dataclass(frozen=True)
class TransitTables:
    """Lazy access to the tables of one store folder, all as of the first use."""

    spark: SparkSession
    store: str

    @cached_property
    def _snapshot(self) -> dict[str, str]:
        return snapshot_tables(self.spark, self.store)

    def path(self, name: str) -> str:
        return self._snapshot.get(name) or table_path(self.store, name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def has(self, name: str) -> bool:
        return _exists(self.spark, self.path(name))

    @property
    def routes(self) -> DataFrame:
        return self.table("routes")

    @property
    def trips(self) -> DataFrame:
        return self.table("trips")

    @property
    def stops(self) -> DataFrame:
        return self.table("stops")

    @property
    def stop_times(self) -> DataFrame:
        return self.table("stop_times")

    @property
    def calendar(self) -> DataFrame:
        return self.table("calendar")

    @property
    def calendar_dates(self) -> DataFrame:
        return self.table("calendar_dates")

    @property
    def delays(self) -> DataFrame:
        return self.table("delays")

    def delays_or_empty(self) -> DataFrame:
        """The delays table, or an empty typed one when the store has none."""
        if self.has("delays"):
            return self.delays
        return self.spark.createDataFrame([], DELAYS_SCHEMA)

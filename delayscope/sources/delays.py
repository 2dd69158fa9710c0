"""Loading a delay-event file into the stored ``delays`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.sources.headered_text import exact_cast, read_headered_text
from delayscope.sources.snapshots import new_snapshot_folder, switch_tables
from delayscope.sources.tables import DELAY_COLUMNS, DELAYS_SCHEMA, TransitTables, table_path

TIMESTAMP_PATTERNS = ("yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "yyyy-MM-dd HH:mm:ss.SSSSSS", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss")


def read_delay_file(spark: SparkSession, path: str) -> DataFrame:
    """A headered delay CSV, all text, bound by header name."""
    return read_headered_text(spark, path)


def typed_delays(raw: DataFrame, trips: DataFrame | None = None) -> DataFrame:
    """Cast the delay columns by name; fill a missing route_id from trips.

    ``service_date`` becomes a date, ``delay_min`` a double (fractions
    allowed), ``recorded_at`` a timestamp, and text that is no such value fails
    the job; other columns keep their text.
    A present route_id is never changed.
    """
    df = raw
    if "route_id" not in df.columns:
        if trips is None:
            df = df.withColumn("route_id", F.lit(None).cast("string"))
        else:
            df = df.join(trips.select("trip_id", F.col("route_id")), "trip_id", "left")
    if "recorded_at" not in df.columns:
        df = df.withColumn("recorded_at", F.lit(None).cast("string"))
    ts = F.coalesce(*[F.try_to_timestamp(F.col("recorded_at").cast("string"), F.lit(p)) for p in TIMESTAMP_PATTERNS])
    types = {f.name: f.dataType for f in DELAYS_SCHEMA.fields}
    parsed = {"service_date": F.col("service_date").try_cast("date"), "delay_min": None, "recorded_at": ts}
    return df.select(*[exact_cast(c, types[c], parsed[c]) if c in parsed else F.col(c).cast(types[c]) for c in DELAY_COLUMNS])


def ingest_delays(spark: SparkSession, path: str, store: str, trips: DataFrame | None = None) -> DataFrame:
    """Replace the stored delays table with the rows of a delay CSV, once all of them are read."""
    loaded = new_snapshot_folder(store)
    typed_delays(read_delay_file(spark, path), trips).write.parquet(table_path(loaded, "delays"))
    switch_tables(spark, store, loaded, ["delays"])
    return TransitTables(spark, store).delays

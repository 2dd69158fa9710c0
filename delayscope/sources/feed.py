"""Transit feeds: reading member tables and storing them.

A feed is either a folder holding one headered CSV per table
(``routes.txt``, ``stop_times.txt``, ...; each may itself be a folder of CSV
parts) or a ZIP archive of such members.

Columns always bind by header name, never by position, and values keep their
exact text: ids keep leading zeros, ``NA`` stays text, blanks, case and
Unicode form are untouched; an empty field is null.  Known columns are cast
to their types when stored, and text that is no such value fails the load;
unknown columns are kept as text.

Members are read by Spark's CSV reader, split across tasks.  Those of a ZIP
archive are first unpacked to the shared work folder, each by a task of its own
and block by block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.session import new_work_path
from delayscope.sources.archives import member_names, read_members
from delayscope.sources.headered_text import exact_cast, read_headered_text
from delayscope.sources.snapshots import new_snapshot_folder, switch_tables
from delayscope.sources.tables import FEED_TYPES, OPTIONAL_FEED_TABLES, REQUIRED_FEED_TABLES, TransitTables, _exists, table_path


class MissingFeedMember(FileNotFoundError):
    """A required member table is absent from the feed."""


def _is_zip(feed: str) -> bool:
    return feed.lower().endswith(".zip")


def member_paths(spark: SparkSession, feed: str, tables: list[str]) -> dict[str, str]:
    """Where the text of each named table is; those that the feed lacks are left out."""
    if _is_zip(feed):
        folder = new_work_path(spark, "unpacked")
        there = set(member_names(spark, feed))
        found = [name for name in tables if f"{name}.txt" in there]
        if found:
            lines = read_members(spark, feed, [f"{name}.txt" for name in found])
            lines.select("member", F.col("lines").cast("string").alias("value")).write.partitionBy("member").text(folder)
        paths = {name: f"{folder}/member={name}.txt" for name in found}
    else:
        paths = {name: f"{feed.rstrip('/')}/{name}.txt" for name in tables}
    return {name: path for name, path in paths.items() if _exists(spark, path)}


def read_feed_table(spark: SparkSession, feed: str, member: str) -> DataFrame:
    """One member of a feed, all columns as text in header order."""
    paths = member_paths(spark, feed, [member])
    if not paths:
        raise MissingFeedMember(f"feed {feed} has no member {member}.txt")
    return read_headered_text(spark, paths[member])


def typed_feed_table(df: DataFrame, table: str) -> DataFrame:
    """Cast the known columns of a text member by name; others stay text."""
    types = FEED_TYPES.get(table, {})
    return df.select(*[exact_cast(c, types[c]) if c in types else F.col(f"`{c}`") for c in df.columns])


def ingest_feed(spark: SparkSession, feed: str, store: str) -> DataFrame:
    """Store every present feed table under its name, replacing older ones.

    All tables change at once, when the last one is written.  A missing required
    member, or text that does not fit its column's type, fails before that;
    missing optional calendars are skipped.  Returns (table, n_rows, n_columns)
    read back from the store.
    """
    paths = member_paths(spark, feed, [*REQUIRED_FEED_TABLES, *OPTIONAL_FEED_TABLES])
    for member in REQUIRED_FEED_TABLES:
        if member not in paths:
            raise MissingFeedMember(f"feed {feed} has no member {member}.txt")
    loaded = new_snapshot_folder(store)
    for member, path in paths.items():
        typed_feed_table(read_headered_text(spark, path), member).write.parquet(table_path(loaded, member))
    switch_tables(spark, store, loaded, list(paths))
    return stored_table_report(spark, store, list(paths))


def stored_table_report(spark: SparkSession, store: str, tables: list[str]) -> DataFrame:
    parts, stored = [], TransitTables(spark, store)
    for name in tables:
        df = stored.table(name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

"""Snapshots of a store: which files hold each table, behind one pointer.

Loading writes new tables to a folder of its own and then replaces the file
``TABLES``, which names the current folder of every table.  Readers follow it,
so they see all tables as they were before a load or all as they are after it,
never some of each.  Tables that a load does not bring stay as they are.  A load
that stops halfway leaves a folder that nothing points to; old folders are left
for the store's own retention rules.  One load runs at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from delayscope.sources.publish import read_text, replace_text

POINTER = "TABLES"


def snapshot_tables(spark: SparkSession, store: str) -> dict[str, str]:
    """Path of each table in the current snapshot; empty for a plain folder of tables."""
    found = json.loads(read_text(spark, store, POINTER) or "{}")
    return {name: f"{store.rstrip('/')}/{place}" for name, place in found.items()}


def new_snapshot_folder(store: str) -> str:
    """A folder of the store for the tables of one load."""
    return f"{store.rstrip('/')}/load-{uuid.uuid4().hex}"


def switch_tables(spark: SparkSession, store: str, folder: str, tables: list[str]) -> None:
    """Let the store's readers see the tables written to ``folder``, all at once."""
    now = json.loads(read_text(spark, store, POINTER) or "{}")
    now |= {name: f"{folder.rsplit('/', 1)[-1]}/{name}.parquet" for name in tables}
    replace_text(spark, store, POINTER, json.dumps(now, indent=1, sort_keys=True))

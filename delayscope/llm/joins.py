"""Joins for rows of which a large share may have the same key, and for tables with any columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most this many keys can each hold more than one in so many rows.
HOT_KEYS = 1024


def join_by_key(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` with ``table``, which holds each key once.

    The few keys with a large share of the rows have their entries sent to all
    tasks; all others meet in a shuffle, where no key is large.  ``rows`` is
    read more than once and should be stored.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("_rows"))
    total = rows.count()
    hot = sizes.where(F.col(key).isNotNull() & (F.col("_rows") > max(1000, total // HOT_KEYS))).select(key).collect()
    if not hot:
        return rows.join(table, key, "left")
    hot = F.broadcast(rows.sparkSession.createDataFrame(hot, rows.select(key).schema))
    entries = F.broadcast(table.join(hot, key, "left_semi"))
    return rows.join(hot, key, "left_semi").join(entries, key, "left").unionByName(rows.join(hot, key, "left_anti").join(table, key, "left"))


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in ``gone``; those with a null id stay, whatever columns they have."""
    return docs.join(gone.select("doc_id"), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])

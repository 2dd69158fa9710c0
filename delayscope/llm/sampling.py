"""Bounded samples that follow the rows, not their order or partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, n: int, key: str = "doc_id") -> DataFrame:
    """n rows (all, if fewer) with small hashes of ``key``.

    Rows are thinned to about 2n by their hash before the n smallest are
    taken, so no task hands on more than its share.  Which ones are taken
    among about 2n depends on the table's size, nothing else.
    """
    parts = 1 << 40
    share = min(parts, -(-parts * (2 * n + 50) // max(1, rows.count())))
    place = F.pmod(F.xxhash64(key), F.lit(parts))
    return rows.where(place < share).orderBy(place, *rows.columns).limit(n)

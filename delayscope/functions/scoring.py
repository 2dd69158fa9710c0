"""Max-normalised weighted scores.

``norm(x) = x / max(x)`` over the whole scored table, dividing by 1 when the
maximum is 0.  This is not min-max scaling: a route with no delay keeps 0 and
the largest value becomes 1.  The maxima are computed once as a scalar
subquery, which Spark evaluates as a separate small job and inlines as a
literal, so no row is paired with any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_max_norms(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add ``columns[src] = src / max(src)`` for every source column.

    The divisors (the maxima, or 1 where a maximum is 0) come from one scalar
    subquery attached once as a struct column, so it is planned and run once.
    """
    divisors = df.select(
        F.struct(
            *[
                F.when(F.max(src).isNull() | (F.max(src) == 0), F.lit(1.0)).otherwise(F.max(src).cast("double")).alias(src)
                for src in columns
            ]
        )
    ).scalar()
    out = df.withColumn("_divisors", divisors)
    for src, dst in columns.items():
        out = out.withColumn(dst, F.col(src).cast("double") / F.col(f"_divisors.{src}"))
    return out.drop("_divisors")


def weighted_sum(weights: dict[str, float]) -> Column:
    """``sum(weight * column)`` in the order given."""
    total = None
    for name, weight in weights.items():
        term = F.lit(float(weight)) * F.col(name)
        total = term if total is None else total + term
    return total

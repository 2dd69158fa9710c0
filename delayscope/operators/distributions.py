"""Delay distributions: column profile, histogram, box-plot data, percentiles.

Exact quantiles use Spark's ``percentile`` (linear interpolation between
order statistics at position ``q*(n-1)``), which keeps a value -> count map
per group: its size is the number of distinct delay values, not rows.  For
very large event tables the ``approx_*`` operators use bounded-error sketches
(``percentile_approx``, HyperLogLog++) whose state does not grow with rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayscope.functions.ranking import top_k

PROFILE_SCHEMA = (
    "column string, count bigint, unique bigint, top string, freq bigint, mean double, std double, "
    "min double, q25 double, q50 double, q75 double, max double, min_text string, max_text string"
)


def _value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, n) of text columns, from one count of their combinations."""
    together = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
    counts = together.select("n", F.inline(pairs)).where(F.col("value").isNotNull())
    return counts.groupBy("column", "value").agg(F.sum("n").alias("n")) if len(columns) > 1 else counts.select("column", "value", "n")


def profile_columns(df: DataFrame, fixed_by: dict[str, list[str]] | None = None) -> DataFrame:
    """One row of descriptive statistics per column of ``df``.

    Text columns get count, unique, top (most frequent, ties by smallest
    value) and freq.  Numeric columns get count, mean, sample deviation, min,
    interpolated quartiles and max.  Date and timestamp columns get count and
    their extremes as ISO text.

    Each text column is counted on its own, with map-side combining, so a scan
    reads that column only and no row is copied.  ``fixed_by`` names text
    columns that another one determines, such as the names of a route by its
    id: they are counted together and read from those few counts.  Where that
    does not hold, results are the same and only the counts are more.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    numeric = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
    temporal = [f for f in fields if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))]
    parts = []
    if text:
        groups = [[key, *[c for c in others if c in text]] for key, others in (fixed_by or {}).items() if key in text]
        grouped = {c for group in groups for c in group}
        groups += [[c] for c in text if c not in grouped]
        counts = reduce(DataFrame.unionByName, [_value_counts(df, group) for group in groups])
        best = counts.groupBy("column").agg(
            F.sum("n").alias("count"),
            F.count(F.lit(1)).alias("unique"),
            F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("top"),
        )
        text_rows = best.select(
            "column", "count", "unique", F.col("top.value").alias("top"), (-F.col("top.neg")).alias("freq")
        )
        names = spark.createDataFrame([(c,) for c in text], "column string")
        parts.append(
            names.join(text_rows, "column", "left").select(
                "column",
                F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
                "top",
                "freq",
            )
        )
    # Numeric and temporal columns share one aggregate pass; each column
    # becomes one struct of the same shape, unpacked into rows afterwards.
    stats = []
    for c in numeric:
        x = F.col(c).cast("double")
        stats.append(
            F.struct(
                F.lit(c).alias("column"),
                F.count(x).alias("count"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"),
                F.min(x).alias("min"),
                F.percentile(x, [0.25, 0.5, 0.75]).alias("q"),
                F.max(x).alias("max"),
                F.lit(None).cast("string").alias("min_text"),
                F.lit(None).cast("string").alias("max_text"),
            )
        )
    for f in temporal:
        fmt = "yyyy-MM-dd" if isinstance(f.dataType, T.DateType) else "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        stats.append(
            F.struct(
                F.lit(f.name).alias("column"),
                F.count(f.name).alias("count"),
                F.lit(None).cast("double").alias("mean"),
                F.lit(None).cast("double").alias("std"),
                F.lit(None).cast("double").alias("min"),
                F.lit(None).cast("array<double>").alias("q"),
                F.lit(None).cast("double").alias("max"),
                F.date_format(F.min(f.name), fmt).alias("min_text"),
                F.date_format(F.max(f.name), fmt).alias("max_text"),
            )
        )
    if stats:
        wide = df.agg(*[s_.alias(f"s{i}") for i, s_ in enumerate(stats)])
        rows = wide.select(F.inline(F.array(*[F.col(f"s{i}") for i in range(len(stats))])))
        parts.append(
            rows.select(
                "column", "count", "mean", "std", "min",
                F.get("q", 0).alias("q25"), F.get("q", 1).alias("q50"), F.get("q", 2).alias("q75"), "max",
                "min_text", "max_text",
            )
        )
    empty = spark.createDataFrame([], PROFILE_SCHEMA)
    out = empty
    for part in parts:
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in empty.schema.fields])


def delay_histogram(delays: DataFrame, bins: int = 40, column: str = "delay_min") -> DataFrame:
    """Non-null delays counted in ``bins`` equal-width bins from min to max.

    Bins are half-open except the last, which also holds the maximum.  When
    min equals max the range widens by 0.5 each way.  Empty bins are kept; no
    values gives no rows.
    """
    values = delays.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    # Range and width as one scalar subquery, attached once as a column.
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).select(
        F.struct(
            F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
            F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
        ).alias("b")
    ).select(F.struct("b.lo", ((F.col("b.hi") - F.col("b.lo")) / F.lit(float(bins))).alias("width")).alias("b")).scalar()
    lo, width = F.col("_b.lo"), F.col("_b.width")

    def start(k):
        return lo + (k - 1) * width

    # The float quotient can land one bin off at an edge; the comparisons
    # against the bin's own edges settle it exactly.
    guess = F.least(F.greatest(F.floor((F.col("v") - lo) / width) + 1, F.lit(1)), F.lit(bins)).cast("int")
    fixed = (
        F.when((guess > 1) & (F.col("v") < start(guess)), guess - 1)
        .when((guess < bins) & (F.col("v") >= start(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    counts = values.withColumn("_b", bounds).select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    spark = delays.sparkSession
    all_bins = (
        spark.range(1, bins + 1)
        .select(F.col("id").cast("int").alias("bin"))
        .withColumn("_b", bounds)
        .where(F.col("_b.lo").isNotNull())
    )
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        start(F.col("bin")).alias("bin_start"),
        start(F.col("bin") + 1).alias("bin_end"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_events"),
    )


def delay_box_stats(delays: DataFrame, group: str = "reason", column: str = "delay_min") -> DataFrame:
    """Quartiles, whiskers (1.5 IQR rule) and outlier count per group.

    Rows with a null group or null delay are left out; groups compare as
    exact text.  The quartiles are one aggregate per group, joined back to
    the rows for a second, conditional aggregate.
    """
    rows = delays.select(F.col(group).alias("g"), F.col(column).cast("double").alias("v")).where(
        F.col("g").isNotNull() & F.col("v").isNotNull()
    )
    quartiles = rows.groupBy("g").agg(F.percentile("v", [0.25, 0.5, 0.75]).alias("q")).select(
        "g", F.get("q", 0).alias("q1"), F.get("q", 1).alias("median"), F.get("q", 2).alias("q3")
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - 1.5 * F.col("iqr")
    high_fence = F.col("q3") + 1.5 * F.col("iqr")
    stats = rows.join(quartiles, "g").groupBy("g", "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min(F.when(F.col("v") >= low_fence, F.col("v"))).alias("_lo"),
        F.max(F.when(F.col("v") <= high_fence, F.col("v"))).alias("_hi"),
        F.count_if((F.col("v") < low_fence) | (F.col("v") > high_fence)).alias("_beyond"),
    )
    # A whisker pulled to the box edge passes no value, so the values beyond
    # the final whiskers are exactly the values beyond the fences.
    whisker_low = F.least(F.col("_lo"), F.col("q1"))
    whisker_high = F.greatest(F.col("_hi"), F.col("q3"))
    return stats.select(
        F.col("g").alias(group), "n_events", "q1", "median", "q3",
        whisker_low.alias("whisker_low"), whisker_high.alias("whisker_high"),
        F.col("_beyond").alias("n_outliers"),
    )


def route_delay_percentiles(delays: DataFrame) -> DataFrame:
    """Exact median, 90th and 95th percentile delay per reported route."""
    values = delays.where(F.col("delay_min").isNotNull())
    return values.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n_delays"),
        F.percentile("delay_min", [0.5, 0.9, 0.95]).alias("p"),
    ).select(
        "route_id", "n_delays",
        F.get("p", 0).alias("p50_delay_min"), F.get("p", 1).alias("p90_delay_min"), F.get("p", 2).alias("p95_delay_min"),
    )


def approx_route_delay_quantiles(delays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per route; rank error ~1/accuracy.

    ``percentile_approx`` returns actual values of the group; its summary
    state is bounded by the accuracy, not by the number of events.
    """
    values = delays.where(F.col("delay_min").isNotNull())
    return values.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n_delays"),
        F.percentile_approx("delay_min", [0.5, 0.9], accuracy).alias("p"),
    ).select("route_id", "n_delays", F.get("p", 0).alias("approx_p50"), F.get("p", 1).alias("approx_p90"))


def approx_distinct_observed_trips(delays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct trips and stops per service date."""
    return delays.groupBy("service_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("trip_id", rsd).alias("approx_trips"),
        F.approx_count_distinct("stop_id", rsd).alias("approx_stops"),
    )


def approx_top_severe_stops(delays: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stops with most severe (over five minutes) delays.

    Counts are combined map-side per stop, so the state is one counter per
    stop and task however many events there are; the reported counts are the
    exact counts, which lie inside any error bound.
    """
    counts = delays.where(F.col("delay_min") > 5).groupBy("stop_id").agg(F.count(F.lit(1)).alias("approx_count"))
    ranked = top_k(counts, n, [F.desc("approx_count"), F.asc("stop_id")])
    return ranked.select("rank", "stop_id", "approx_count")

"""Live delay measures in which a correction replaces what its call counted before.

For every call the stream has seen, its latest row is stored by service date.
A micro-batch looks up the calls of its own dates, writes those that are new or
changed together with what they were, and turns them into signed changes: the
new value is added to its route, stop and hour, the former one is taken out,
wherever it counted.  The changes go onto the totals of the batch before.

Every batch writes folders under its own number and reads only those of earlier
ones, so a batch that runs again after a stop writes the same once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.functions.measures import PARTIAL_COLUMNS, SEVERE_MINUTES, finish_partials, merge_partials
from delayscope.functions.service_time import TIME_PATTERN
from delayscope.operators.quality import EVENT_KEY
from delayscope.sources.keyed import latest_rows
from delayscope.sources.tables import folder_names
from delayscope.streaming.delays import _run, delay_stream

COUNTED = ("recorded_at", "route_id", "planned_arrival", "delay_min")
TOTALS_SCHEMA = "level string, id string, _n long, _n_delay long, _sum_delay double, _n_severe long, _n_on_time long"
BATCH = "_batch="


def _groups(prefix: str) -> Column:
    """The route, stop and hour that a call counts for."""
    planned = F.col(f"{prefix}planned_arrival")
    hour = F.when(planned.rlike(TIME_PATTERN), F.regexp_replace(F.regexp_extract(planned, TIME_PATTERN, 1), r"^0+(?=\d)", ""))
    ids = (("route", F.col(f"{prefix}route_id")), ("stop", F.col("stop_id")), ("hour", hour))
    return F.array(*[F.struct(F.lit(level).alias("level"), value.alias("id")) for level, value in ids])


def _signed(changes: DataFrame, prefix: str, sign: int) -> DataFrame:
    """Partial sums per group, to be added (1) or taken out (-1)."""
    delay, one = F.col("delay"), F.lit(sign).cast("long")
    rows = changes.where(F.col(f"{prefix}recorded_at").isNotNull()).select(F.explode(_groups(prefix)).alias("g"), F.col(f"{prefix}delay_min").alias("delay"))

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, one).otherwise(0))

    sums = (count(F.lit(True)), count(delay.isNotNull()), F.coalesce(F.sum(delay * sign), F.lit(0.0)), count(delay > SEVERE_MINUTES), count(delay <= 0))
    return rows.groupBy("g.level", "g.id").agg(*(s.alias(c) for s, c in zip(sums, PARTIAL_COLUMNS)))


def _earlier(spark: SparkSession, folder: str, batch_id: int | None = None) -> list[str]:
    """Folders of the batches before ``batch_id`` (of all batches, if None), in order."""
    numbers = sorted(int(name.removeprefix(BATCH)) for name in folder_names(spark, folder) if name.startswith(BATCH))
    return [f"{folder}/{BATCH}{n:012d}" for n in numbers if batch_id is None or n < batch_id]


def update_totals(batch: DataFrame, batch_id: int, root: str) -> None:
    """Bring the stored calls and totals below ``root`` up to date with newly arrived events."""
    spark, own = batch.sparkSession, f"{BATCH}{batch_id:012d}"
    new = latest_rows(batch.select(*EVENT_KEY, *COUNTED), list(EVENT_KEY), ["recorded_at"])
    before = [F.col(c).alias(f"old_{c}") for c in COUNTED]
    folders = _earlier(spark, f"{root}/calls", batch_id)
    if folders:
        dates = [r.service_date for r in batch.select("service_date").distinct().collect()]  # one per calendar day at most
        stored = spark.read.option("basePath", f"{root}/calls").parquet(*folders).where(F.col("service_date").isin(dates))
        old = latest_rows(stored.select(*EVENT_KEY, *COUNTED), list(EVENT_KEY), ["recorded_at"]).select(*EVENT_KEY, *before)
        changes = new.join(old, list(EVENT_KEY), "left").where(F.col("old_recorded_at").isNull() | (F.col("recorded_at") > F.col("old_recorded_at")))
    else:
        changes = new.select("*", *(F.lit(None).cast(new.schema[c].dataType).alias(f"old_{c}") for c in COUNTED))
    changes.write.mode("overwrite").partitionBy("service_date").parquet(f"{root}/calls/{own}")
    if not [name for name in folder_names(spark, f"{root}/calls/{own}") if name.startswith("service_date=")]:
        return  # only rows that were there before
    written = spark.read.parquet(f"{root}/calls/{own}")
    totals = _signed(written, "", 1).unionByName(_signed(written, "old_", -1))
    folders = _earlier(spark, f"{root}/totals", batch_id)
    if folders:
        totals = totals.unionByName(spark.read.schema(TOTALS_SCHEMA).parquet(folders[-1]))
    summed = totals.groupBy("level", "id").agg(*merge_partials()).where(F.col("_n") > 0)
    summed.write.mode("overwrite").parquet(f"{root}/totals/{own}")


def streaming_corrected_kpis(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None, available_now: bool = True) -> DataFrame:
    """Measures per (level, id), the levels being route, stop and hour, over the latest row of every call.

    Events may arrive in any order; re-sent rows and those older than what a
    call counts already change nothing.  A group without calls disappears.
    """
    stream = delay_stream(spark, landing, files_per_batch)
    _run(stream.writeStream.foreachBatch(lambda batch, batch_id: update_totals(batch, batch_id, root)), f"{root}/_checkpoint", available_now)
    folders = _earlier(spark, f"{root}/totals")
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(folders[-1]) if folders else spark.createDataFrame([], TOTALS_SCHEMA)
    return totals.select("level", "id", *finish_partials())

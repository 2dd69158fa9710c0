"""How published delay measures change afterwards, through late reports and corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayscope.functions.measures import SEVERE_MINUTES
from delayscope.operators.quality import EVENT_KEY


def kpi_revisions(delays: DataFrame, publish_after_hours: int = 30) -> DataFrame:
    """Per service date, the measures as first published and as they are now.

    The first figures know what was recorded up to ``publish_after_hours`` after
    the date's midnight (UTC), the final ones everything.  In both, a call counts
    once, by its latest row.  ``n_added`` calls were reported later, and
    ``n_changed`` ones have another delay now.  Both states come from one
    grouping of the events by call.
    """
    row = F.struct("recorded_at", "delay_min")
    published = F.timestamp_add("HOUR", F.lit(publish_after_hours), F.col("service_date").cast("timestamp"))
    calls = delays.groupBy(*EVENT_KEY).agg(F.max(F.when(F.col("recorded_at") < published, row)).alias("first"), F.max(row).alias("final"))

    def measures(state: str) -> list[Column]:
        delay, n = F.col(f"{state}.delay_min"), F.count(state)
        severe = F.try_divide(F.count_if(delay > SEVERE_MINUTES), n)
        return [n.alias(f"n_events_{state}"), F.avg(delay).alias(f"avg_delay_min_{state}"), severe.alias(f"share_over_5min_{state}")]

    known = F.col("first").isNotNull()
    changed = known & ~F.col("first.delay_min").eqNullSafe(F.col("final.delay_min"))
    found = calls.groupBy("service_date").agg(*measures("first"), *measures("final"), F.count_if(~known).alias("n_added"), F.count_if(changed).alias("n_changed"))
    states = [f"{name}_{state}" for name in ("n_events", "avg_delay_min", "share_over_5min") for state in ("first", "final")]
    return found.select("service_date", *states, "n_added", "n_changed")

"""Delay measures per station name.

Events are aggregated per stop first (partial sums), the small per-stop
table is joined to stops, and the partial sums are added per station key.
The hub stop therefore never meets the join as a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.measures import PARTIAL_COLUMNS, finish_partials, partial_measures
from delayscope.functions.text import station_key


def station_delay_kpis(delays: DataFrame, stops: DataFrame) -> DataFrame:
    """Measures per normalised stop name; events at unknown stops drop."""
    per_stop = delays.groupBy("stop_id").agg(*partial_measures())
    keyed = stops.select("stop_id", station_key("stop_name").alias("station_key"))
    joined = per_stop.join(keyed, "stop_id")
    per_station = joined.groupBy("station_key").agg(
        F.count(F.lit(1)).alias("n_stops"), *[F.sum(c).alias(c) for c in PARTIAL_COLUMNS]
    )
    return per_station.select("station_key", "n_stops", *finish_partials())

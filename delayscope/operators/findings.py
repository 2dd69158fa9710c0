"""Headline findings: the worst route by mean delay, by severe share, and the
worst planned hour, each as one row with a readable message.

Each finding is one aggregate (``min`` over a sort-key struct) over a grouped
table, so no table is sorted to pick a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.operators.punctuality import hour_delay_kpis, route_delay_kpis


def _worst(value: F.Column, ties: list[F.Column], label: F.Column, finding: str) -> F.Column:
    """Aggregate: the row with the largest ``value`` (nulls last) as a finding."""
    keys = [value.isNull(), -F.coalesce(value, F.lit(0.0)), *ties]
    row = F.struct(label.alias("label"), value.alias("value"), F.col("n_events"))
    best = F.min(F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)], row.alias("row"))).getField("row")
    return F.struct(F.lit(finding).alias("finding"), *[best.getField(c).alias(c) for c in ("label", "value", "n_events")])


def headline_findings(delays: DataFrame, routes: DataFrame) -> DataFrame:
    """Exactly three rows: worst_route_avg, worst_route_share, worst_hour."""
    by_route = route_delay_kpis(delays, routes)
    label = F.coalesce(F.col("route_short_name"), F.col("route_id"))
    avg, share = F.col("avg_delay_min"), F.col("share_over_5min")
    route = [F.col("route_id").isNull(), F.col("route_id")]
    worst_routes = by_route.select(
        F.array(_worst(avg, route, label, "worst_route_avg"), _worst(share, route, label, "worst_route_share")).alias("rows")
    )
    by_hour = hour_delay_kpis(delays).where(F.col("hour").isNotNull())
    worst_hour = by_hour.select(F.array(_worst(avg, [F.col("hour")], F.col("hour").cast("string"), "worst_hour")).alias("rows"))
    rows = worst_routes.unionByName(worst_hour).select(F.inline("rows"))
    v = F.col("value")
    # Events without a route can be the worst group; they have no name to show.
    name = F.coalesce(F.concat(F.lit("Route "), F.col("label")), F.lit("The group of events without a route"))
    message = (
        F.when(F.coalesce("n_events", F.lit(0)) == 0, F.lit("No delay events are available for this finding."))
        .when(
            F.col("finding") == "worst_route_avg",
            F.format_string("%s has the highest mean delay: %.1f minutes over %d events.", name, v, F.col("n_events")),
        )
        .when(
            F.col("finding") == "worst_route_share",
            F.format_string("%s has the highest share of delays over 5 minutes: %.1f%% of %d events.", name, v * 100, F.col("n_events")),
        )
        .otherwise(
            F.format_string("Hour %s has the highest mean delay: %.1f minutes over %d events.", F.col("label"), v, F.col("n_events"))
        )
    )
    return rows.select("finding", "label", "value", F.col("n_events").cast("long"), message.alias("message"))

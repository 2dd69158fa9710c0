"""Revised measures of one made-up day, worked out by hand."""

from __future__ import annotations

import datetime as dt

from delayscope.operators.revisions import kpi_revisions


def test_first_and_final_figures_of_a_day(spark):
    day = dt.date(2025, 11, 3)

    def event(trip, delay, *when):
        return (day, trip, "A", delay, dt.datetime(2025, 11, *when))

    rows = [
        event("same", 6.0, 3, 8, 0), event("same", 6.0, 3, 8, 0),
        event("corrected", 8.0, 3, 9, 0), event("corrected", 2.0, 4, 6, 0),  # at the moment of publication: too late for it
        event("emptied", 1.0, 4, 5, 59), event("emptied", None, 5, 1, 0),
        event("late", 10.0, 6, 0, 0),
    ]
    delays = spark.createDataFrame(rows, "service_date date, trip_id string, stop_id string, delay_min double, recorded_at timestamp")
    assert [tuple(r) for r in kpi_revisions(delays).collect()] == [(day, 3, 4, 5.0, 6.0, 2 / 3, 0.5, 1, 2)]
    late = kpi_revisions(delays.where("trip_id = 'late'")).first()
    assert (late.n_events_first, late.avg_delay_min_first, late.share_over_5min_first, late.n_added) == (0, None, None, 1)

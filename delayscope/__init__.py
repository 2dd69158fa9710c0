"""Transit punctuality analytics on Apache Spark.

The package reads a GTFS-style timetable (routes, trips, stops, stop_times,
calendar, calendar_dates) and a table of observed arrival delays, and computes
service volumes, headways, punctuality measures by route, stop and hour, delay
distributions, route priority and stop hotspot scores, and what-if estimates of
the delay saved by improving the worst routes.

Layout:

* ``functions`` -- column expressions shared by the operators (service-day
  time parsing, the four delay measures, max-normalised scores, ranking).
* ``sources`` -- reading feeds and stored tables, ingest and CSV export.
* ``operators`` -- ``DataFrame -> DataFrame`` transformations, one per KPI.
* ``plans`` -- runnable jobs of the form ``job(spark, tables_dir)`` that read
  stored tables and return a result DataFrame (and write exports where the
  job asks for it).
* ``streaming`` -- Structured Streaming versions of ingest and live KPIs.
"""

__version__ = "0.1.0"

WITH latest AS (
  SELECT * FROM delays
  QUALIFY row_number() OVER (PARTITION BY service_date, trip_id, stop_id ORDER BY recorded_at DESC) = 1),
new_dates AS (SELECT DISTINCT service_date FROM delays WHERE recorded_at >= '2025-11-24 00:00:00+00')
SELECT service_date, route_id, count(*) AS n_events, avg(delay_min) AS avg_delay_min,
       count(*) FILTER (WHERE delay_min > 5) / count(*) AS share_over_5min,
       count(*) FILTER (WHERE delay_min <= 0) / count(*) AS share_on_time_or_early,
       service_date IN (SELECT service_date FROM new_dates) AS updated
FROM latest GROUP BY service_date, route_id

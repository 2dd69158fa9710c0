WITH ranked AS (
  SELECT *, recorded_at < service_date::TIMESTAMP + INTERVAL 30 HOUR AS early FROM delays),
final AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY service_date, trip_id, stop_id ORDER BY recorded_at DESC) AS rn FROM ranked) WHERE rn = 1),
published AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY service_date, trip_id, stop_id ORDER BY recorded_at DESC) AS rn FROM ranked WHERE early) WHERE rn = 1)
SELECT f.service_date, count(p.trip_id) AS n_events_first, count(*) AS n_events_final,
       avg(p.delay_min) AS avg_delay_min_first, avg(f.delay_min) AS avg_delay_min_final,
       count(*) FILTER (p.delay_min > 5)::DOUBLE / nullif(count(p.trip_id), 0) AS share_over_5min_first,
       count(*) FILTER (f.delay_min > 5)::DOUBLE / count(*) AS share_over_5min_final,
       count(*) FILTER (p.trip_id IS NULL) AS n_added,
       count(*) FILTER (p.trip_id IS NOT NULL AND p.delay_min IS DISTINCT FROM f.delay_min) AS n_changed
FROM final f LEFT JOIN published p ON f.service_date = p.service_date AND f.trip_id = p.trip_id AND f.stop_id = p.stop_id
GROUP BY f.service_date

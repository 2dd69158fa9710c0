WITH latest AS (
  SELECT * FROM delays
  QUALIFY row_number() OVER (PARTITION BY service_date, trip_id, stop_id ORDER BY recorded_at DESC) = 1),
severe AS (
  SELECT l.service_date, t.route_id, l.trip_id, l.stop_id, l.delay_min,
         (CASE WHEN regexp_matches(l.actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(l.actual_arrival, '(\d+)\s*:\s*(\d+)\s*:\s*(\d+)', 1) AS BIGINT)*3600 + CAST(regexp_extract(l.actual_arrival, '(\d+)\s*:\s*(\d+)\s*:\s*(\d+)', 2) AS BIGINT)*60 + CAST(regexp_extract(l.actual_arrival, '(\d+)\s*:\s*(\d+)\s*:\s*(\d+)', 3) AS BIGINT) END) AS sec
  FROM latest l JOIN trips t ON t.trip_id = l.trip_id WHERE l.delay_min > 5),
breaks AS (
  SELECT *, coalesce(sec - lag(sec) OVER (PARTITION BY service_date, route_id ORDER BY sec) > 1800, true)::INT AS is_new
  FROM severe WHERE sec IS NOT NULL),
numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY service_date, route_id ORDER BY sec, is_new DESC ROWS UNBOUNDED PRECEDING) AS spell FROM breaks)
SELECT service_date, route_id, min(sec) AS start_sec, max(sec) AS end_sec, count(*) AS n_events,
       count(DISTINCT trip_id) AS n_trips, count(DISTINCT stop_id) AS n_stops, max(delay_min) AS max_delay_min
FROM numbered GROUP BY service_date, route_id, spell

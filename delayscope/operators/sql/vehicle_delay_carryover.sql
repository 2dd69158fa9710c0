WITH latest AS (
  SELECT * FROM delays
  QUALIFY row_number() OVER (PARTITION BY service_date, trip_id, stop_id ORDER BY recorded_at DESC) = 1),
events AS (
  SELECT * FROM (
    SELECT l.service_date, t.block_id, l.trip_id, l.stop_id, l.delay_min,
           (CASE WHEN regexp_matches(l.planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(l.planned_arrival, '(\d+)\s*:\s*(\d+)\s*:\s*(\d+)', 1) AS BIGINT)*3600 + CAST(regexp_extract(l.planned_arrival, '(\d+)\s*:\s*(\d+)\s*:\s*(\d+)', 2) AS BIGINT)*60 + CAST(regexp_extract(l.planned_arrival, '(\d+)\s*:\s*(\d+)\s*:\s*(\d+)', 3) AS BIGINT) END) AS sec
    FROM latest l JOIN trips t ON t.trip_id = l.trip_id WHERE t.block_id IS NOT NULL AND l.delay_min IS NOT NULL)
  WHERE sec IS NOT NULL),
runs AS (
  SELECT service_date, block_id, trip_id, min(sec) AS first_sec, max(sec) AS last_sec,
         first(delay_min ORDER BY sec, stop_id) AS first_delay, last(delay_min ORDER BY sec, stop_id) AS last_delay
  FROM events GROUP BY service_date, block_id, trip_id),
pairs AS (
  SELECT service_date, block_id, trip_id, lag(trip_id) OVER w AS previous_trip_id,
         (first_sec - lag(last_sec) OVER w) / 60.0 AS layover_min,
         lag(last_delay) OVER w AS previous_end_delay_min, first_delay AS start_delay_min
  FROM runs WINDOW w AS (PARTITION BY service_date, block_id ORDER BY first_sec, trip_id))
SELECT *, greatest(0.0, least(previous_end_delay_min, start_delay_min)) AS carried_min
FROM pairs WHERE previous_trip_id IS NOT NULL

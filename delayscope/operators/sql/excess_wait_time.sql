WITH latest AS (
  SELECT * FROM delays
  QUALIFY row_number() OVER (PARTITION BY service_date, trip_id, stop_id ORDER BY recorded_at DESC) = 1),
calls AS (
  SELECT * FROM (
    SELECT l.service_date, l.trip_id, l.stop_id, t.route_id,
           (CASE WHEN regexp_matches(l.planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(l.planned_arrival, '(\d+)\s*:\s*(\d+)\s*:\s*(\d+)', 1) AS BIGINT)*3600 + CAST(regexp_extract(l.planned_arrival, '(\d+)\s*:\s*(\d+)\s*:\s*(\d+)', 2) AS BIGINT)*60 + CAST(regexp_extract(l.planned_arrival, '(\d+)\s*:\s*(\d+)\s*:\s*(\d+)', 3) AS BIGINT) END) AS planned_sec,
           (CASE WHEN regexp_matches(l.actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(l.actual_arrival, '(\d+)\s*:\s*(\d+)\s*:\s*(\d+)', 1) AS BIGINT)*3600 + CAST(regexp_extract(l.actual_arrival, '(\d+)\s*:\s*(\d+)\s*:\s*(\d+)', 2) AS BIGINT)*60 + CAST(regexp_extract(l.actual_arrival, '(\d+)\s*:\s*(\d+)\s*:\s*(\d+)', 3) AS BIGINT) END) AS actual_sec
    FROM latest l JOIN trips t ON t.trip_id = l.trip_id)
  WHERE planned_sec IS NOT NULL AND actual_sec IS NOT NULL),
gaps AS (
  SELECT route_id,
         planned_sec - lag(planned_sec) OVER (PARTITION BY service_date, route_id, stop_id ORDER BY planned_sec) AS p,
         actual_sec - lag(actual_sec) OVER (PARTITION BY service_date, route_id, stop_id ORDER BY actual_sec) AS a
  FROM calls),
waits AS (
  SELECT route_id, count(p) AS n_headways,
         sum(p * p)::DOUBLE / nullif(2 * sum(p), 0) / 60.0 AS planned_wait_min,
         sum(a * a)::DOUBLE / nullif(2 * sum(a), 0) / 60.0 AS actual_wait_min
  FROM gaps GROUP BY route_id)
SELECT *, actual_wait_min - planned_wait_min AS excess_wait_min FROM waits WHERE n_headways > 0

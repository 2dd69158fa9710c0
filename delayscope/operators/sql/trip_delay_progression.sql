WITH latest AS (
  SELECT service_date, trip_id, stop_id, route_id, planned_arrival, actual_arrival, delay_min, reason, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY service_date, trip_id, stop_id ORDER BY recorded_at DESC) AS rn FROM delays)
  WHERE rn = 1),
e AS (SELECT *, (CASE WHEN regexp_matches(planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 1) AS BIGINT)*3600 + CAST(regexp_extract(planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 2) AS BIGINT)*60 + CAST(regexp_extract(planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 3) AS BIGINT) END) AS planned_sec FROM latest)
SELECT service_date, trip_id, stop_id, planned_sec, delay_min,
       delay_min - lag(delay_min) OVER (PARTITION BY service_date, trip_id ORDER BY planned_sec, stop_id) AS delay_change
FROM e WHERE delay_min IS NOT NULL AND planned_sec IS NOT NULL

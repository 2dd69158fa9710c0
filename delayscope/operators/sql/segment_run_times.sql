WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY service_date, trip_id, stop_id ORDER BY recorded_at DESC) AS rn FROM delays)
  WHERE rn = 1),
timed AS (
  SELECT service_date, trip_id, stop_id, (CASE WHEN regexp_matches(planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 1) AS BIGINT)*3600 + CAST(regexp_extract(planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 2) AS BIGINT)*60 + CAST(regexp_extract(planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 3) AS BIGINT) END) AS planned_sec, (CASE WHEN regexp_matches(actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 1) AS BIGINT)*3600 + CAST(regexp_extract(actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 2) AS BIGINT)*60 + CAST(regexp_extract(actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 3) AS BIGINT) END) AS actual_sec
  FROM latest),
seg AS (
  SELECT trip_id,
         lag(stop_id) OVER w AS from_stop_id, stop_id AS to_stop_id,
         planned_sec - lag(planned_sec) OVER w AS p, actual_sec - lag(actual_sec) OVER w AS a
  FROM timed WHERE planned_sec IS NOT NULL AND actual_sec IS NOT NULL
  WINDOW w AS (PARTITION BY service_date, trip_id ORDER BY planned_sec, stop_id))
SELECT t.route_id, s.from_stop_id, s.to_stop_id, count(*) AS n_segments, avg(s.p) / 60.0 AS avg_planned_min,
       avg(s.a) / 60.0 AS avg_observed_min, avg(s.a - s.p) / 60.0 AS avg_extra_min
FROM seg s JOIN trips t ON t.trip_id = s.trip_id
WHERE s.from_stop_id IS NOT NULL
GROUP BY t.route_id, s.from_stop_id, s.to_stop_id

WITH latest AS (
  SELECT service_date, trip_id, stop_id, route_id, planned_arrival, actual_arrival, delay_min, reason, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY service_date, trip_id, stop_id ORDER BY recorded_at DESC) AS rn FROM delays)
  WHERE rn = 1),
a AS (
  SELECT l.service_date, t.route_id, l.stop_id, l.trip_id, (CASE WHEN regexp_matches(l.actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(l.actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 1) AS BIGINT)*3600 + CAST(regexp_extract(l.actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 2) AS BIGINT)*60 + CAST(regexp_extract(l.actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 3) AS BIGINT) END) AS actual_sec
  FROM latest l JOIN trips t ON t.trip_id = l.trip_id),
h AS (
  SELECT *, (actual_sec - lag(actual_sec) OVER (PARTITION BY service_date, route_id, stop_id ORDER BY actual_sec, trip_id)) / 60.0 AS headway_min
  FROM a WHERE actual_sec IS NOT NULL)
SELECT route_id, count(*) AS n_headways, sum(CASE WHEN headway_min < 2.0 THEN 1 ELSE 0 END)::BIGINT AS n_bunched,
       sum(CASE WHEN headway_min < 2.0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS bunched_share
FROM h WHERE headway_min IS NOT NULL GROUP BY route_id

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
placed AS (
  SELECT c.*, coalesce(s.parent_station, c.stop_id) AS place_id FROM calls c LEFT JOIN stops s ON s.stop_id = c.stop_id),
connections AS (
  SELECT e.place_id, e.actual_sec, min(ROW(c.planned_sec, c.trip_id, c.stop_id, c.actual_sec)) AS c
  FROM placed e JOIN placed c
    ON c.service_date = e.service_date AND c.place_id = e.place_id AND c.route_id <> e.route_id
   AND c.planned_sec BETWEEN e.planned_sec + 180 AND e.planned_sec + 1200
  GROUP BY e.service_date, e.trip_id, e.stop_id, e.place_id, e.actual_sec)
SELECT place_id, count(*) AS n_connections, count(*) FILTER (WHERE c[4] < actual_sec) AS n_missed,
       count(*) FILTER (WHERE c[4] < actual_sec) / count(*) AS missed_share
FROM connections GROUP BY place_id

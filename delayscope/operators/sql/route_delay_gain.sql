WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY service_date, trip_id, stop_id ORDER BY recorded_at DESC) AS rn FROM delays)
  WHERE rn = 1),
e AS (SELECT *, (CASE WHEN regexp_matches(planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 1) AS BIGINT)*3600 + CAST(regexp_extract(planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 2) AS BIGINT)*60 + CAST(regexp_extract(planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 3) AS BIGINT) END) AS planned_sec FROM latest),
k AS (SELECT * FROM e WHERE delay_min IS NOT NULL AND planned_sec IS NOT NULL),
s AS (
  SELECT service_date, trip_id, count(*) AS n_stops,
         arg_min(delay_min, (planned_sec, stop_id)) AS first_delay_min,
         arg_max(delay_min, (planned_sec, stop_id)) AS last_delay_min
  FROM k GROUP BY service_date, trip_id)
SELECT t.route_id, count(*) AS n_trips, avg(s.first_delay_min) AS avg_first_delay_min,
       avg(s.last_delay_min) AS avg_last_delay_min, avg(s.last_delay_min - s.first_delay_min) AS avg_delay_gain_min,
       sum(CASE WHEN s.last_delay_min - s.first_delay_min > 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_trips_losing_time
FROM s JOIN trips t ON t.trip_id = s.trip_id
WHERE s.n_stops >= 2
GROUP BY t.route_id

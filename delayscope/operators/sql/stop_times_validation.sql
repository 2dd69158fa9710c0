WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id, arrival_time, departure_time, stop_id, stop_sequence, pickup_type, drop_off_type ORDER BY trip_id) AS copy_no FROM stop_times)
SELECT s.trip_id, s.arrival_time, s.departure_time, s.stop_id, s.stop_sequence, s.pickup_type, s.drop_off_type,
  CASE WHEN s.trip_id NOT IN (SELECT trip_id FROM trips) THEN 'unknown_trip'
       WHEN s.stop_id NOT IN (SELECT stop_id FROM stops) THEN 'unknown_stop'
       WHEN (s.arrival_time IS NOT NULL AND (CASE WHEN regexp_matches(s.arrival_time, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(s.arrival_time, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 1) AS BIGINT)*3600 + CAST(regexp_extract(s.arrival_time, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 2) AS BIGINT)*60 + CAST(regexp_extract(s.arrival_time, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 3) AS BIGINT) END) IS NULL)
         OR (s.departure_time IS NOT NULL AND (CASE WHEN regexp_matches(s.departure_time, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(s.departure_time, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 1) AS BIGINT)*3600 + CAST(regexp_extract(s.departure_time, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 2) AS BIGINT)*60 + CAST(regexp_extract(s.departure_time, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 3) AS BIGINT) END) IS NULL) THEN 'bad_time'
       WHEN copy_no > 1 THEN 'repeated_row' END AS issue
FROM s

SELECT d.service_date, d.trip_id, d.stop_id, d.route_id, d.planned_arrival, d.actual_arrival, d.delay_min, d.reason, d.recorded_at,
  CASE WHEN (CASE WHEN regexp_matches(d.planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(d.planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 1) AS BIGINT)*3600 + CAST(regexp_extract(d.planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 2) AS BIGINT)*60 + CAST(regexp_extract(d.planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 3) AS BIGINT) END) IS NULL THEN 'bad_planned_time'
       WHEN d.delay_min IS NULL THEN 'missing_delay'
       WHEN t.trip_id IS NULL THEN 'unknown_trip'
       WHEN d.route_id IS NOT NULL AND d.route_id <> t.route_id THEN 'route_mismatch'
       WHEN (CASE WHEN regexp_matches(d.actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(d.actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 1) AS BIGINT)*3600 + CAST(regexp_extract(d.actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 2) AS BIGINT)*60 + CAST(regexp_extract(d.actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 3) AS BIGINT) END) IS NULL
         OR (CASE WHEN regexp_matches(d.actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(d.actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 1) AS BIGINT)*3600 + CAST(regexp_extract(d.actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 2) AS BIGINT)*60 + CAST(regexp_extract(d.actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 3) AS BIGINT) END) <> CAST(round(greatest((CASE WHEN regexp_matches(d.planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(d.planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 1) AS BIGINT)*3600 + CAST(regexp_extract(d.planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 2) AS BIGINT)*60 + CAST(regexp_extract(d.planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 3) AS BIGINT) END) + d.delay_min * 60.0, 0.0)) AS BIGINT)
         THEN 'actual_mismatch' END AS issue
FROM delays d LEFT JOIN trips t ON t.trip_id = d.trip_id

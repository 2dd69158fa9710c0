SELECT trip_id, stop_id, stop_sequence, arrival_time,
       CASE WHEN regexp_matches(arrival_time, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(arrival_time, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 1) AS BIGINT)*3600 + CAST(regexp_extract(arrival_time, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 2) AS BIGINT)*60 + CAST(regexp_extract(arrival_time, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 3) AS BIGINT) END AS arrival_sec,
       CASE WHEN regexp_matches(arrival_time, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(arrival_time, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 1) AS INTEGER) END AS hour
FROM stop_times

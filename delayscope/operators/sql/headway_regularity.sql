WITH calls AS (
  SELECT st.stop_id, st.trip_id, st.arrival_time, t.route_id, CASE WHEN regexp_matches(st.arrival_time, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(st.arrival_time, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 1) AS BIGINT)*3600 + CAST(regexp_extract(st.arrival_time, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 2) AS BIGINT)*60 + CAST(regexp_extract(st.arrival_time, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 3) AS BIGINT) END AS arrival_sec
  FROM stop_times st JOIN trips t ON t.trip_id = st.trip_id),
ordered AS (
  SELECT *, (arrival_sec - lag(arrival_sec) OVER (PARTITION BY route_id, stop_id ORDER BY arrival_sec, trip_id, arrival_time)) / 60.0 AS headway_min
  FROM calls WHERE arrival_sec IS NOT NULL)
SELECT route_id, stop_id, count(*) AS n_headways, avg(headway_min) AS avg_headway_min,
       stddev_samp(headway_min) AS std_headway_min,
       CASE WHEN stddev_samp(headway_min) IS NOT NULL AND avg(headway_min) <> 0
            THEN stddev_samp(headway_min) / avg(headway_min) END AS cv
FROM ordered WHERE headway_min IS NOT NULL GROUP BY route_id, stop_id

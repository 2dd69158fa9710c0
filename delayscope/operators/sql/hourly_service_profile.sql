SELECT r.route_type, CASE WHEN regexp_matches(st.arrival_time, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(st.arrival_time, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 1) AS INTEGER) END AS hour, count(*) AS n_calls, count(DISTINCT st.trip_id) AS n_trips
FROM stop_times st JOIN trips t ON t.trip_id = st.trip_id JOIN routes r ON r.route_id = t.route_id
GROUP BY 1, 2

SELECT r.route_id, r.route_short_name, r.route_long_name, count(*) AS n_delay_events,
       avg(delay_min) AS avg_delay_min,
       sum(CASE WHEN delay_min > 5 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_over_5min,
       sum(CASE WHEN delay_min <= 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_on_time_or_early
FROM delays d JOIN trips t ON t.trip_id = d.trip_id JOIN routes r ON r.route_id = t.route_id
GROUP BY r.route_id, r.route_short_name, r.route_long_name

SELECT 'trips_unknown_route' AS "check", count(*) AS n_rows FROM trips WHERE route_id NOT IN (SELECT route_id FROM routes)
UNION ALL SELECT 'trips_unknown_service', count(*) FROM trips
  WHERE service_id NOT IN (SELECT service_id FROM calendar UNION SELECT service_id FROM calendar_dates)
UNION ALL SELECT 'stop_times_unknown_trip', count(*) FROM stop_times WHERE trip_id NOT IN (SELECT trip_id FROM trips)
UNION ALL SELECT 'stop_times_unknown_stop', count(*) FROM stop_times WHERE stop_id NOT IN (SELECT stop_id FROM stops)
UNION ALL SELECT 'stops_unknown_parent', count(*) FROM stops WHERE parent_station IS NOT NULL AND parent_station NOT IN (SELECT stop_id FROM stops)
UNION ALL SELECT 'delays_unknown_trip', count(*) FROM delays WHERE trip_id NOT IN (SELECT trip_id FROM trips)
UNION ALL SELECT 'delays_unknown_stop', count(*) FROM delays WHERE stop_id NOT IN (SELECT stop_id FROM stops)
UNION ALL SELECT 'delays_route_mismatch', count(*) FROM delays d JOIN trips t ON t.trip_id = d.trip_id
  WHERE d.route_id IS NOT NULL AND d.route_id <> t.route_id
UNION ALL SELECT 'routes_without_trips', count(*) FROM routes WHERE route_id NOT IN (SELECT route_id FROM trips WHERE route_id IS NOT NULL)
UNION ALL SELECT 'stops_without_calls', count(*) FROM stops WHERE stop_id NOT IN (SELECT stop_id FROM stop_times WHERE stop_id IS NOT NULL)
UNION ALL SELECT 'stop_times_repeated_rows', (SELECT count(*) FROM stop_times) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stop_times))
UNION ALL SELECT 'delays_repeated_rows', (SELECT count(*) FROM delays) - (SELECT count(*) FROM (SELECT DISTINCT * FROM delays))

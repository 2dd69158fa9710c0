SELECT r.route_id, r.route_short_name, r.route_long_name, r.route_type, t.n_trips
FROM routes r JOIN (SELECT route_id, count(DISTINCT trip_id) AS n_trips FROM trips GROUP BY route_id) t
  ON t.route_id = r.route_id

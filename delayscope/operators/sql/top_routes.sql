SELECT * FROM (
  SELECT row_number() OVER (ORDER BY t.n_trips DESC, r.route_id) AS rank, r.route_id, r.route_short_name,
         r.route_long_name, t.n_trips
  FROM routes r JOIN (SELECT route_id, count(DISTINCT trip_id) AS n_trips FROM trips GROUP BY route_id) t
    ON t.route_id = r.route_id) WHERE rank <= 20

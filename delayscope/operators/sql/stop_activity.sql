SELECT s.stop_id, s.stop_name, s.stop_lat, s.stop_lon, c.n_arrivals
FROM stops s JOIN (SELECT stop_id, count(*) AS n_arrivals FROM stop_times GROUP BY stop_id) c ON c.stop_id = s.stop_id

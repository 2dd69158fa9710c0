SELECT * FROM (
  SELECT row_number() OVER (ORDER BY c.n_arrivals DESC, s.stop_id) AS rank, s.stop_id, s.stop_name, c.n_arrivals
  FROM stops s JOIN (SELECT stop_id, count(*) AS n_arrivals FROM stop_times GROUP BY stop_id) c
    ON c.stop_id = s.stop_id) WHERE rank <= 20

SELECT route_id, count(*) AS n_delays, quantile_cont(delay_min, 0.5) AS p50_delay_min,
       quantile_cont(delay_min, 0.9) AS p90_delay_min, quantile_cont(delay_min, 0.95) AS p95_delay_min
FROM delays WHERE delay_min IS NOT NULL GROUP BY route_id

WITH e AS (SELECT d.*, r.route_type FROM delays d LEFT JOIN routes r ON r.route_id = d.route_id)
SELECT 'route' AS level, route_type, route_id, count(*) AS n_events,
       avg(delay_min) AS avg_delay_min,
       sum(CASE WHEN delay_min > 5 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_over_5min,
       sum(CASE WHEN delay_min <= 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_on_time_or_early FROM e GROUP BY route_type, route_id
UNION ALL SELECT 'route_type', route_type, NULL, count(*) AS n_events,
       avg(delay_min) AS avg_delay_min,
       sum(CASE WHEN delay_min > 5 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_over_5min,
       sum(CASE WHEN delay_min <= 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_on_time_or_early FROM e GROUP BY route_type
UNION ALL SELECT 'all', NULL, NULL, count(*) AS n_events,
       avg(delay_min) AS avg_delay_min,
       sum(CASE WHEN delay_min > 5 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_over_5min,
       sum(CASE WHEN delay_min <= 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_on_time_or_early FROM e

WITH rk AS (SELECT d.route_id, r.route_short_name, r.route_long_name, d.n_events, d.avg_delay_min,
       d.share_over_5min, d.share_on_time_or_early, d.impact_score
FROM (SELECT route_id, count(*) AS n_events,
       avg(delay_min) AS avg_delay_min,
       sum(CASE WHEN delay_min > 5 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_over_5min,
       sum(CASE WHEN delay_min <= 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_on_time_or_early,
       CASE WHEN avg(delay_min) IS NOT NULL THEN greatest(avg(delay_min), 0) * count(*) END AS impact_score
      FROM delays GROUP BY route_id) d
LEFT JOIN routes r ON r.route_id = d.route_id),
a AS (SELECT 'worst_route_avg' AS finding, coalesce(route_short_name, route_id) AS label, avg_delay_min AS value, n_events
      FROM rk ORDER BY avg_delay_min DESC NULLS LAST, route_id NULLS LAST LIMIT 1),
s AS (SELECT 'worst_route_share' AS finding, coalesce(route_short_name, route_id) AS label, share_over_5min AS value, n_events
      FROM rk ORDER BY share_over_5min DESC NULLS LAST, route_id NULLS LAST LIMIT 1),
h AS (SELECT 'worst_hour' AS finding, CAST(hour AS VARCHAR) AS label, avg(delay_min) AS value, count(*) AS n_events
      FROM (SELECT CASE WHEN regexp_matches(planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 1) AS INTEGER) END AS hour, delay_min FROM delays) WHERE hour IS NOT NULL
      GROUP BY hour ORDER BY value DESC NULLS LAST, hour LIMIT 1),
f AS (SELECT * FROM (VALUES ('worst_route_avg'), ('worst_route_share'), ('worst_hour')) t(finding))
SELECT f.finding, x.label, x.value, x.n_events
FROM f LEFT JOIN (SELECT * FROM a UNION ALL SELECT * FROM s UNION ALL SELECT * FROM h) x ON x.finding = f.finding

SELECT rank, route_id, route_short_name, route_long_name, n_events, avg_delay_min, share_over_5min, share_on_time_or_early FROM (
  SELECT *, row_number() OVER (ORDER BY avg_delay_min DESC NULLS LAST, route_id ASC NULLS LAST) AS rank
  FROM (SELECT d.route_id, r.route_short_name, r.route_long_name, d.n_events, d.avg_delay_min,
       d.share_over_5min, d.share_on_time_or_early, d.impact_score
FROM (SELECT route_id, count(*) AS n_events,
       avg(delay_min) AS avg_delay_min,
       sum(CASE WHEN delay_min > 5 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_over_5min,
       sum(CASE WHEN delay_min <= 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_on_time_or_early,
       CASE WHEN avg(delay_min) IS NOT NULL THEN greatest(avg(delay_min), 0) * count(*) END AS impact_score
      FROM delays GROUP BY route_id) d
LEFT JOIN routes r ON r.route_id = d.route_id) WHERE n_events >= 50) WHERE rank <= 15

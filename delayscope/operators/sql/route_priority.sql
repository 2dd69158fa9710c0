WITH scheduled AS (
  SELECT r.route_id, r.route_short_name, r.route_long_name, r.route_type, t.n_trips
  FROM routes r JOIN (SELECT route_id, count(DISTINCT trip_id) AS n_trips FROM trips GROUP BY route_id) t
    ON t.route_id = r.route_id),
measured AS (SELECT route_id, count(*) AS n_events,
       avg(delay_min) AS avg_delay_min,
       sum(CASE WHEN delay_min > 5 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_over_5min,
       sum(CASE WHEN delay_min <= 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_on_time_or_early FROM delays GROUP BY route_id),
filled AS (
  SELECT s.*, coalesce(m.n_events, 0) AS n_events, coalesce(m.avg_delay_min, 0.0) AS avg_delay_min,
         coalesce(m.share_over_5min, 0.0) AS share_over_5min,
         coalesce(m.share_on_time_or_early, 0.0) AS share_on_time_or_early,
         greatest(coalesce(m.avg_delay_min, 0.0), 0.0) * coalesce(m.n_events, 0) AS impact_score
  FROM scheduled s LEFT JOIN measured m ON m.route_id = s.route_id),
maxima AS (SELECT max(impact_score) AS mi, max(n_trips) AS mt, max(share_over_5min) AS ms FROM filled),
scored AS (
  SELECT f.*,
         f.impact_score / CASE WHEN mi = 0 THEN 1.0 ELSE mi END AS norm_impact,
         f.n_trips::DOUBLE / CASE WHEN mt = 0 THEN 1.0 ELSE mt END AS norm_trips,
         f.share_over_5min / CASE WHEN ms = 0 THEN 1.0 ELSE ms END AS norm_share_over_5
  FROM filled f, maxima),
prioritised AS (
  SELECT *, 0.5 * norm_impact + 0.3 * norm_trips + 0.2 * norm_share_over_5 AS priority_score,
         row_number() OVER (ORDER BY round(0.5 * norm_impact + 0.3 * norm_trips + 0.2 * norm_share_over_5, 12) DESC, route_id) AS rank
  FROM scored)
SELECT rank, route_id, route_short_name, route_long_name, route_type, n_trips, n_events, avg_delay_min,
       share_over_5min, share_on_time_or_early, impact_score, norm_impact, norm_trips, norm_share_over_5, priority_score
FROM prioritised

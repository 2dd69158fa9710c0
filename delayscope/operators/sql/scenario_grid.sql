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
  FROM scored),
route_rows AS (SELECT d.route_id, r.route_short_name, r.route_long_name, d.n_events, d.avg_delay_min,
       d.share_over_5min, d.share_on_time_or_early, d.impact_score
FROM (SELECT route_id, count(*) AS n_events,
       avg(delay_min) AS avg_delay_min,
       sum(CASE WHEN delay_min > 5 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_over_5min,
       sum(CASE WHEN delay_min <= 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_on_time_or_early,
       CASE WHEN avg(delay_min) IS NOT NULL THEN greatest(avg(delay_min), 0) * count(*) END AS impact_score
      FROM delays GROUP BY route_id) d
LEFT JOIN routes r ON r.route_id = d.route_id),
joined AS (
  SELECT r.*, p.rank AS priority_rank FROM route_rows r LEFT JOIN prioritised p ON p.route_id = r.route_id),
g AS (
SELECT 5 AS top_n, 0.25::DOUBLE AS improvement_factor, coalesce(sum(impact_score), 0.0) AS b,
       coalesce(sum(CASE WHEN (CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 5) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.25) ELSE avg_delay_min END) IS NOT NULL THEN greatest(CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 5) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.25) ELSE avg_delay_min END, 0) * n_events END), 0.0) AS s FROM joined
UNION ALL SELECT 5 AS top_n, 0.5::DOUBLE AS improvement_factor, coalesce(sum(impact_score), 0.0) AS b,
       coalesce(sum(CASE WHEN (CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 5) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.5) ELSE avg_delay_min END) IS NOT NULL THEN greatest(CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 5) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.5) ELSE avg_delay_min END, 0) * n_events END), 0.0) AS s FROM joined
UNION ALL SELECT 5 AS top_n, 0.75::DOUBLE AS improvement_factor, coalesce(sum(impact_score), 0.0) AS b,
       coalesce(sum(CASE WHEN (CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 5) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.75) ELSE avg_delay_min END) IS NOT NULL THEN greatest(CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 5) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.75) ELSE avg_delay_min END, 0) * n_events END), 0.0) AS s FROM joined
UNION ALL SELECT 5 AS top_n, 1.0::DOUBLE AS improvement_factor, coalesce(sum(impact_score), 0.0) AS b,
       coalesce(sum(CASE WHEN (CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 5) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 1.0) ELSE avg_delay_min END) IS NOT NULL THEN greatest(CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 5) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 1.0) ELSE avg_delay_min END, 0) * n_events END), 0.0) AS s FROM joined
UNION ALL SELECT 10 AS top_n, 0.25::DOUBLE AS improvement_factor, coalesce(sum(impact_score), 0.0) AS b,
       coalesce(sum(CASE WHEN (CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 10) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.25) ELSE avg_delay_min END) IS NOT NULL THEN greatest(CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 10) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.25) ELSE avg_delay_min END, 0) * n_events END), 0.0) AS s FROM joined
UNION ALL SELECT 10 AS top_n, 0.5::DOUBLE AS improvement_factor, coalesce(sum(impact_score), 0.0) AS b,
       coalesce(sum(CASE WHEN (CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 10) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.5) ELSE avg_delay_min END) IS NOT NULL THEN greatest(CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 10) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.5) ELSE avg_delay_min END, 0) * n_events END), 0.0) AS s FROM joined
UNION ALL SELECT 10 AS top_n, 0.75::DOUBLE AS improvement_factor, coalesce(sum(impact_score), 0.0) AS b,
       coalesce(sum(CASE WHEN (CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 10) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.75) ELSE avg_delay_min END) IS NOT NULL THEN greatest(CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 10) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.75) ELSE avg_delay_min END, 0) * n_events END), 0.0) AS s FROM joined
UNION ALL SELECT 10 AS top_n, 1.0::DOUBLE AS improvement_factor, coalesce(sum(impact_score), 0.0) AS b,
       coalesce(sum(CASE WHEN (CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 10) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 1.0) ELSE avg_delay_min END) IS NOT NULL THEN greatest(CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 10) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 1.0) ELSE avg_delay_min END, 0) * n_events END), 0.0) AS s FROM joined
UNION ALL SELECT 20 AS top_n, 0.25::DOUBLE AS improvement_factor, coalesce(sum(impact_score), 0.0) AS b,
       coalesce(sum(CASE WHEN (CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 20) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.25) ELSE avg_delay_min END) IS NOT NULL THEN greatest(CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 20) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.25) ELSE avg_delay_min END, 0) * n_events END), 0.0) AS s FROM joined
UNION ALL SELECT 20 AS top_n, 0.5::DOUBLE AS improvement_factor, coalesce(sum(impact_score), 0.0) AS b,
       coalesce(sum(CASE WHEN (CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 20) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.5) ELSE avg_delay_min END) IS NOT NULL THEN greatest(CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 20) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.5) ELSE avg_delay_min END, 0) * n_events END), 0.0) AS s FROM joined
UNION ALL SELECT 20 AS top_n, 0.75::DOUBLE AS improvement_factor, coalesce(sum(impact_score), 0.0) AS b,
       coalesce(sum(CASE WHEN (CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 20) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.75) ELSE avg_delay_min END) IS NOT NULL THEN greatest(CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 20) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.75) ELSE avg_delay_min END, 0) * n_events END), 0.0) AS s FROM joined
UNION ALL SELECT 20 AS top_n, 1.0::DOUBLE AS improvement_factor, coalesce(sum(impact_score), 0.0) AS b,
       coalesce(sum(CASE WHEN (CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 20) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 1.0) ELSE avg_delay_min END) IS NOT NULL THEN greatest(CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 20) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 1.0) ELSE avg_delay_min END, 0) * n_events END), 0.0) AS s FROM joined
UNION ALL SELECT 50 AS top_n, 0.25::DOUBLE AS improvement_factor, coalesce(sum(impact_score), 0.0) AS b,
       coalesce(sum(CASE WHEN (CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 50) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.25) ELSE avg_delay_min END) IS NOT NULL THEN greatest(CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 50) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.25) ELSE avg_delay_min END, 0) * n_events END), 0.0) AS s FROM joined
UNION ALL SELECT 50 AS top_n, 0.5::DOUBLE AS improvement_factor, coalesce(sum(impact_score), 0.0) AS b,
       coalesce(sum(CASE WHEN (CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 50) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.5) ELSE avg_delay_min END) IS NOT NULL THEN greatest(CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 50) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.5) ELSE avg_delay_min END, 0) * n_events END), 0.0) AS s FROM joined
UNION ALL SELECT 50 AS top_n, 0.75::DOUBLE AS improvement_factor, coalesce(sum(impact_score), 0.0) AS b,
       coalesce(sum(CASE WHEN (CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 50) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.75) ELSE avg_delay_min END) IS NOT NULL THEN greatest(CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 50) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 0.75) ELSE avg_delay_min END, 0) * n_events END), 0.0) AS s FROM joined
UNION ALL SELECT 50 AS top_n, 1.0::DOUBLE AS improvement_factor, coalesce(sum(impact_score), 0.0) AS b,
       coalesce(sum(CASE WHEN (CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 50) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 1.0) ELSE avg_delay_min END) IS NOT NULL THEN greatest(CASE WHEN (priority_rank IS NOT NULL AND priority_rank <= 50) AND avg_delay_min > 0 THEN avg_delay_min * (1 - 1.0) ELSE avg_delay_min END, 0) * n_events END), 0.0) AS s FROM joined)
SELECT top_n::INTEGER AS top_n, improvement_factor, b AS baseline_total_delay_min, s AS scenario_total_delay_min,
       b - s AS reduction_delay_min, CASE WHEN b > 0 THEN (b - s) / b ELSE 0.0 END AS reduction_pct
FROM g

WITH active AS (
  SELECT s.stop_id, s.stop_name, s.stop_lat, s.stop_lon, c.n_arrivals
  FROM stops s JOIN (SELECT stop_id, count(*) AS n_arrivals FROM stop_times GROUP BY stop_id) c ON c.stop_id = s.stop_id),
measured AS (SELECT stop_id, count(*) AS n_delay_events,
       avg(delay_min) AS avg_delay_min,
       sum(CASE WHEN delay_min > 5 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_over_5min,
       sum(CASE WHEN delay_min <= 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_on_time_or_early FROM delays GROUP BY stop_id),
filled AS (
  SELECT a.*, coalesce(m.n_delay_events, 0) AS n_delay_events, coalesce(m.avg_delay_min, 0.0) AS avg_delay_min,
         coalesce(m.share_over_5min, 0.0) AS share_over_5min,
         coalesce(m.share_on_time_or_early, 0.0) AS share_on_time_or_early,
         a.n_arrivals * greatest(coalesce(m.avg_delay_min, 0.0), 0.0) * greatest(coalesce(m.n_delay_events, 0), 1) AS impact_score
  FROM active a LEFT JOIN measured m ON m.stop_id = a.stop_id),
maxima AS (SELECT max(impact_score) AS mi, max(n_arrivals) AS ma FROM filled),
scored AS (
  SELECT f.*, f.impact_score / CASE WHEN mi = 0 THEN 1.0 ELSE mi END AS norm_impact,
         f.n_arrivals::DOUBLE / CASE WHEN ma = 0 THEN 1.0 ELSE ma END AS norm_arrivals
  FROM filled f, maxima),
ranked AS (
  SELECT *, 0.7 * norm_impact + 0.3 * norm_arrivals AS hotspot_score,
         row_number() OVER (ORDER BY round(0.7 * norm_impact + 0.3 * norm_arrivals, 12) DESC, stop_id) AS rank
  FROM scored)
SELECT rank, stop_id, stop_name, stop_lat, stop_lon, n_arrivals, n_delay_events, avg_delay_min, share_over_5min,
       share_on_time_or_early, impact_score, norm_impact, norm_arrivals, hotspot_score
FROM ranked

WITH k AS (SELECT count(*) AS n_events,
       avg(delay_min) AS avg_delay_min,
       sum(CASE WHEN delay_min > 5 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_over_5min,
       sum(CASE WHEN delay_min <= 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_on_time_or_early FROM delays)
SELECT 'n_delay_events' AS metric, n_events::DOUBLE AS value FROM k
UNION ALL SELECT 'avg_delay_min', avg_delay_min FROM k
UNION ALL SELECT 'share_over_5min', share_over_5min FROM k
UNION ALL SELECT 'share_on_time_or_early', share_on_time_or_early FROM k

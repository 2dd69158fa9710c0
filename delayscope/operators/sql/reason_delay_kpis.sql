SELECT lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')) AS reason_key, count(*) AS n_events,
       coalesce(sum(delay_min), 0.0) AS total_delay_min, avg(delay_min) AS avg_delay_min,
       count(*)::DOUBLE / (SELECT count(*) FROM delays) AS share_of_events
FROM delays GROUP BY 1

SELECT replace(lower(trim(nfc_normalize(s.stop_name))), 'ß', 'ss') AS station_key, count(DISTINCT d.stop_id) AS n_stops, count(*) AS n_events,
       avg(delay_min) AS avg_delay_min,
       sum(CASE WHEN delay_min > 5 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_over_5min,
       sum(CASE WHEN delay_min <= 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share_on_time_or_early
FROM delays d JOIN stops s ON s.stop_id = d.stop_id GROUP BY 1

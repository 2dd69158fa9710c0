SELECT route_id, count(*) AS n_events,
       sum(CASE WHEN lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')) = 'on_time' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS on_time,
       sum(CASE WHEN lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')) = 'vehicle_late' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS vehicle_late,
       sum(CASE WHEN lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')) = 'connection_wait' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS connection_wait,
       sum(CASE WHEN lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')) = 'signal_failure' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS signal_failure,
       sum(CASE WHEN lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')) = 'infrastructure_issue' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS infrastructure_issue,
       sum(CASE WHEN lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')) = 'congestion' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS congestion,
       sum(CASE WHEN lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')) = 'early_departure' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS early_departure,
       sum(CASE WHEN lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')) IS NULL OR lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')) NOT IN ('on_time', 'vehicle_late', 'connection_wait', 'signal_failure', 'infrastructure_issue', 'congestion', 'early_departure') THEN 1 ELSE 0 END)::DOUBLE / count(*) AS other_share
FROM delays GROUP BY route_id

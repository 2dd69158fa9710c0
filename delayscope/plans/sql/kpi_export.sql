SELECT 'route_schedule_kpis' AS file, count(*) AS n_rows
FROM (SELECT DISTINCT r.route_id FROM routes r JOIN trips t ON t.route_id = r.route_id)
UNION ALL SELECT 'stop_activity_kpis', least(count(*), 5000)
FROM (SELECT DISTINCT s.stop_id FROM stops s JOIN stop_times st ON st.stop_id = s.stop_id)
UNION ALL SELECT 'delay_kpis_route', count(*)
FROM (SELECT DISTINCT r.route_id FROM delays d JOIN trips t ON t.trip_id = d.trip_id JOIN routes r ON r.route_id = t.route_id)

SELECT 'routes' AS metric, count(*) AS value FROM routes
UNION ALL SELECT 'trips', count(*) FROM trips
UNION ALL SELECT 'stops', count(*) FROM stops

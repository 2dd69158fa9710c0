SELECT d.*, r.route_short_name, r.route_long_name, r.route_type
FROM delays d LEFT JOIN routes r ON r.route_id = d.route_id

WITH dates(side, d) AS (VALUES ('before', DATE '2025-11-03'), ('after', DATE '2025-11-24')),
running AS (
  SELECT c.service_id, side FROM calendar c, dates
  WHERE strftime(d, '%Y%m%d') BETWEEN start_date AND end_date
    AND [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(d)] = 1
    AND NOT EXISTS (FROM calendar_dates x WHERE x.service_id = c.service_id AND x.date = strftime(d, '%Y%m%d') AND x.exception_type = 2)
  UNION
  SELECT x.service_id, side FROM calendar_dates x, dates WHERE x.date = strftime(d, '%Y%m%d') AND x.exception_type = 1),
calls AS (
  SELECT DISTINCT trip_id, stop_sequence, stop_id,
         regexp_replace(arrival_time, '^(\d:\d\d:\d\d)$', '0\1') AS a, regexp_replace(departure_time, '^(\d:\d\d:\d\d)$', '0\1') AS d
  FROM stop_times),
journeys AS (
  SELECT trip_id, list({'stop': stop_id, 'a': coalesce(a, '<null>'), 'd': coalesce(d, '<null>')} ORDER BY stop_sequence) AS journey
  FROM calls GROUP BY trip_id),
counts AS (
  SELECT t.route_id, journey, count(*) FILTER (WHERE side = 'before') AS b, count(*) FILTER (WHERE side = 'after') AS a
  FROM journeys JOIN trips t USING (trip_id) JOIN running USING (service_id) GROUP BY t.route_id, journey)
SELECT route_id, sum(b)::BIGINT AS n_before, sum(a)::BIGINT AS n_after, sum(least(a, b))::BIGINT AS n_kept,
       sum(b - least(a, b))::BIGINT AS n_dropped, sum(a - least(a, b))::BIGINT AS n_added
FROM counts GROUP BY route_id

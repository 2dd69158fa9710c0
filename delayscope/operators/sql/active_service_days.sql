WITH dates AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2025-11-03', DATE '2025-11-30' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
regular AS (
  SELECT c.service_id, dates.d FROM calendar c, dates
  WHERE dates.d BETWEEN strptime(c.start_date, '%Y%m%d')::DATE AND strptime(c.end_date, '%Y%m%d')::DATE
    AND [c.monday, c.tuesday, c.wednesday, c.thursday, c.friday, c.saturday, c.sunday][isodow(dates.d)] = 1),
ex AS (SELECT service_id, strptime(date, '%Y%m%d')::DATE AS d, exception_type FROM calendar_dates),
running AS (
  SELECT service_id, d FROM regular
  WHERE NOT EXISTS (SELECT 1 FROM ex WHERE ex.service_id = regular.service_id AND ex.d = regular.d AND ex.exception_type = 2)
  UNION
  SELECT ex.service_id, ex.d FROM ex JOIN dates ON dates.d = ex.d WHERE ex.exception_type = 1),
services AS (SELECT service_id FROM calendar UNION SELECT service_id FROM calendar_dates)
SELECT s.service_id, CAST(count(r.d) AS INTEGER) AS n_days, min(r.d) AS first_date, max(r.d) AS last_date
FROM services s LEFT JOIN running r ON r.service_id = s.service_id GROUP BY s.service_id

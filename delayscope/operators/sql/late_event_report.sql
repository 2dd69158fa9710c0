WITH e AS (
  SELECT service_date,
         (epoch_us(recorded_at) - ((service_date - DATE '1970-01-01')::BIGINT * 86400 + coalesce((CASE WHEN regexp_matches(actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 1) AS BIGINT)*3600 + CAST(regexp_extract(actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 2) AS BIGINT)*60 + CAST(regexp_extract(actual_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 3) AS BIGINT) END), (CASE WHEN regexp_matches(planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$') THEN CAST(regexp_extract(planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 1) AS BIGINT)*3600 + CAST(regexp_extract(planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 2) AS BIGINT)*60 + CAST(regexp_extract(planned_arrival, '^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$', 3) AS BIGINT) END))) * 1000000) / 60000000.0 AS late_min
  FROM delays)
SELECT service_date, count(*) AS n_rows, sum(CASE WHEN late_min > 60 THEN 1 ELSE 0 END)::BIGINT AS n_late,
       sum(CASE WHEN late_min > 60 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS late_share, max(late_min) AS max_lateness_min
FROM e GROUP BY service_date

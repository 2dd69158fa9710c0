WITH v AS (SELECT reason, delay_min::DOUBLE AS v FROM delays WHERE reason IS NOT NULL AND delay_min IS NOT NULL),
q AS (SELECT reason, count(*) AS n_events, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY reason),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.reason, f.n_events, f.q1, f.median, f.q3,
       least(min(CASE WHEN v.v >= f.lf THEN v.v END), f.q1) AS whisker_low,
       greatest(max(CASE WHEN v.v <= f.hf THEN v.v END), f.q3) AS whisker_high,
       sum(CASE WHEN v.v < f.lf OR v.v > f.hf THEN 1 ELSE 0 END) AS n_outliers
FROM f JOIN v ON v.reason = f.reason
GROUP BY f.reason, f.n_events, f.q1, f.median, f.q3, f.lf, f.hf

WITH v AS (SELECT delay_min::DOUBLE AS v FROM delays WHERE delay_min IS NOT NULL),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
k AS (SELECT range AS bin FROM range(1, 41)),
edges AS (SELECT bin, lo + (bin - 1) * ((hi - lo) / 40.0) AS bin_start, lo + bin * ((hi - lo) / 40.0) AS bin_end
          FROM k, b WHERE lo IS NOT NULL)
SELECT e.bin::INTEGER AS bin, e.bin_start, e.bin_end,
       (SELECT count(*) FROM v WHERE v.v >= e.bin_start AND (v.v < e.bin_end OR (e.bin = 40 AND v.v <= e.bin_end))) AS n_events
FROM edges e

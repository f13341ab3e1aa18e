-- 100-bin histogram of pressures below 2000 (exact while the table has at most 2,000,000 rows).
WITH v AS (SELECT CAST(PRESSURE AS DOUBLE) AS x FROM derived_env WHERE PRESSURE < 2000),
r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
             CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi FROM v HAVING COUNT(*) > 0),
b AS (SELECT LEAST(GREATEST(CAST(floor((x - lo) / ((hi - lo) / 100)) AS INTEGER), 0), 99) AS bin FROM v, r)
SELECT CAST(i.bin AS INTEGER) AS bin, lo + i.bin * ((hi - lo) / 100) AS lo, lo + (i.bin + 1) * ((hi - lo) / 100) AS hi,
       (SELECT COUNT(*) FROM b WHERE b.bin = i.bin) AS n
FROM r CROSS JOIN range(100) i(bin)

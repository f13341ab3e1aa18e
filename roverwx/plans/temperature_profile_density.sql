-- Gaussian kernel density (Scott bandwidth) of sols 1183-1336 air temperature on 100 points.
WITH v AS (SELECT CAST(ATS_LOCAL_TEMP1 AS DOUBLE) - 273.15 AS x FROM calibrated_env
           WHERE sol BETWEEN 1183 AND 1336 AND ATS_LOCAL_TEMP1 IS NOT NULL),
s AS (SELECT COUNT(*) AS n, stddev_samp(x) * pow(COUNT(*), -0.2) AS h, MIN(x) AS mn, MAX(x) AS mx FROM v
      HAVING COUNT(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT CAST(i AS INTEGER) AS i, (mn - 2 * h) + i * ((mx + 2 * h) - (mn - 2 * h)) / 99 AS x, n, h
      FROM s CROSS JOIN range(100) r(i))
SELECT g.i, g.x, SUM(exp(-0.5 * ((g.x - v.x) / g.h) * ((g.x - v.x) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g CROSS JOIN v GROUP BY g.i, g.x, g.n, g.h

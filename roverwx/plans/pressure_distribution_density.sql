-- Pressure density on 200 points over [min, max], scaled by n times the 100-bin width (exact up to 2,000,000 rows).
WITH v AS (SELECT CAST(PRESSURE AS DOUBLE) AS x FROM derived_env WHERE PRESSURE < 2000),
s AS (SELECT COUNT(*) AS n, stddev_samp(x) * pow(COUNT(*), -0.2) AS h, MIN(x) AS mn, MAX(x) AS mx FROM v
      HAVING COUNT(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT CAST(i AS INTEGER) AS i, mn + i * (mx - mn) / 199 AS x, n, h, (mx - mn) / 100 AS w
      FROM s CROSS JOIN range(200) r(i))
SELECT g.i, g.x,
  g.n * g.w * SUM(exp(-0.5 * ((g.x - v.x) / g.h) * ((g.x - v.x) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS count_density
FROM g CROSS JOIN v GROUP BY g.i, g.x, g.n, g.h, g.w

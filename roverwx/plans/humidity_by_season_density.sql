-- Relative humidity density per first-year season (exact while no season exceeds the 150,000-row cap).
WITH v AS (
  SELECT c.season, CAST(d.LOCAL_RELATIVE_HUMIDITY AS DOUBLE) AS x
  FROM derived_env d JOIN season_calendar c ON d.sol BETWEEN c.sol_start AND c.sol_end
  WHERE c.ord BETWEEN 1 AND 4 AND d.LOCAL_RELATIVE_HUMIDITY > CAST(0.1 AS FLOAT)
), s AS (
  SELECT season, COUNT(*) AS n, stddev_samp(x) * pow(COUNT(*), -0.2) AS h, MIN(x) AS mn, MAX(x) AS mx
  FROM v GROUP BY 1 HAVING COUNT(*) >= 2 AND stddev_samp(x) > 0
), g AS (
  SELECT season, CAST(i AS INTEGER) AS i, (mn - 2 * h) + i * ((mx + 2 * h) - (mn - 2 * h)) / 99 AS x, n, h
  FROM s CROSS JOIN range(100) r(i)
)
SELECT g.season, g.i, g.x,
  SUM(exp(-0.5 * ((g.x - v.x) / g.h) * ((g.x - v.x) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v USING (season) GROUP BY g.season, g.i, g.x, g.n, g.h

-- Air temperature readings beyond their season's whiskers (exact while no season exceeds the 200,000-row cap).
WITH v AS (
  SELECT c.season, CAST(e.sol AS INTEGER) AS sol, e.SCLK, CAST(e.ATS_LOCAL_TEMP1 AS DOUBLE) - 273.15 AS x
  FROM calibrated_env e JOIN season_calendar c ON e.sol BETWEEN c.sol_start AND c.sol_end
  WHERE c.ord BETWEEN 1 AND 8 AND e.ATS_LOCAL_TEMP1 IS NOT NULL
), q AS (
  SELECT season, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1
), w AS (
  SELECT q.season, LEAST(MIN(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)), q1) AS lo,
         GREATEST(MAX(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)), q3) AS hi
  FROM q JOIN v USING (season) GROUP BY q.season, q.q1, q.q3
)
SELECT v.season, v.sol, v.SCLK, v.x AS temp_c FROM v JOIN w USING (season) WHERE v.x < w.lo OR v.x > w.hi

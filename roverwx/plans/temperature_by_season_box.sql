-- Air temperature (Celsius) box statistics per season of years 1-2 (exact while no season exceeds the 200,000-row cap).
WITH v AS (
  SELECT c.season, c.ord, CAST(e.ATS_LOCAL_TEMP1 AS DOUBLE) - 273.15 AS x
  FROM calibrated_env e JOIN season_calendar c ON e.sol BETWEEN c.sol_start AND c.sol_end
  WHERE c.ord BETWEEN 1 AND 8 AND e.ATS_LOCAL_TEMP1 IS NOT NULL
), q AS (
  SELECT season, ord, COUNT(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1, 2
), w AS (
  SELECT q.season, LEAST(MIN(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_lo,
         GREATEST(MAX(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_hi
  FROM q JOIN v USING (season) GROUP BY q.season, q.q1, q.q3
)
SELECT q.season, q.ord, q.n, q.q1, q.median, q.q3, w.whisker_lo, w.whisker_hi,
  (SELECT COUNT(*) FROM v WHERE v.season = q.season AND (v.x < w.whisker_lo OR v.x > w.whisker_hi)) AS n_outliers
FROM q JOIN w USING (season)

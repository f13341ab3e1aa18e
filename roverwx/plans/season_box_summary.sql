-- Box statistics of four derived variables per season over all rows (pressure below 2000).
WITH v AS (
  SELECT c.season, 'PRESSURE' AS variable, CAST(d.PRESSURE AS DOUBLE) AS x
  FROM derived_env d JOIN season_calendar c ON d.sol BETWEEN c.sol_start AND c.sol_end WHERE d.PRESSURE < 2000
  UNION ALL SELECT c.season, 'LOCAL_RELATIVE_HUMIDITY', CAST(d.LOCAL_RELATIVE_HUMIDITY AS DOUBLE)
  FROM derived_env d JOIN season_calendar c ON d.sol BETWEEN c.sol_start AND c.sol_end
  WHERE d.LOCAL_RELATIVE_HUMIDITY IS NOT NULL
  UNION ALL SELECT c.season, 'SURFACE_TEMPERATURE', CAST(d.SURFACE_TEMPERATURE AS DOUBLE)
  FROM derived_env d JOIN season_calendar c ON d.sol BETWEEN c.sol_start AND c.sol_end
  WHERE d.SURFACE_TEMPERATURE IS NOT NULL
  UNION ALL SELECT c.season, 'HORIZONTAL_WIND_SPEED', CAST(d.HORIZONTAL_WIND_SPEED AS DOUBLE)
  FROM derived_env d JOIN season_calendar c ON d.sol BETWEEN c.sol_start AND c.sol_end
  WHERE d.HORIZONTAL_WIND_SPEED IS NOT NULL
), q AS (
  SELECT season, variable, COUNT(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY 1, 2
), w AS (
  SELECT q.season, q.variable,
    MIN(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS wlo,
    MAX(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whi
  FROM q JOIN v USING (season, variable) GROUP BY 1, 2
)
SELECT q.season, q.variable, q.n, q.q1, q.median, q.q3,
  LEAST(w.wlo, q.q1) AS whisker_lo, GREATEST(w.whi, q.q3) AS whisker_hi,
  (SELECT COUNT(*) FROM v WHERE v.season = q.season AND v.variable = q.variable
     AND (v.x < LEAST(w.wlo, q.q1) OR v.x > GREATEST(w.whi, q.q3))) AS n_outliers
FROM q JOIN w USING (season, variable)

-- Daily mean pressure per sol (means below 1500 only), one row per containing season.
WITH daily AS (
  SELECT CAST(sol AS INTEGER) AS sol,
         AVG(CAST(PRESSURE AS DOUBLE)) AS mean_pressure,
         COUNT(PRESSURE) AS n
  FROM derived_env GROUP BY 1
)
SELECT d.sol, c.season, d.mean_pressure, d.n
FROM daily d LEFT JOIN season_calendar c ON d.sol BETWEEN c.sol_start AND c.sol_end
WHERE d.mean_pressure < 1500

-- Per season and variable: n, mean, min and max over non-null values (pressure below 2000).
WITH v AS (
  SELECT CAST(sol AS INTEGER) AS sol, 'pressure' AS variable,
         CASE WHEN PRESSURE < 2000 THEN CAST(PRESSURE AS DOUBLE) END AS x FROM derived_env
  UNION ALL SELECT CAST(sol AS INTEGER), 'humidity', CAST(LOCAL_RELATIVE_HUMIDITY AS DOUBLE) FROM derived_env
  UNION ALL SELECT CAST(sol AS INTEGER), 'wind_speed', CAST(HORIZONTAL_WIND_SPEED AS DOUBLE) FROM derived_env
  UNION ALL SELECT CAST(sol AS INTEGER), 'temp_c', CAST(ATS_LOCAL_TEMP1 AS DOUBLE) - 273.15 FROM calibrated_env
), g AS (
  SELECT c.season, c.ord, c.sol_start, c.sol_end, vv.variable
  FROM season_calendar c CROSS JOIN (VALUES ('pressure'), ('temp_c'), ('humidity'), ('wind_speed')) vv(variable)
)
SELECT g.season, g.ord, g.variable, COUNT(v.x) AS n, AVG(v.x) AS mean, MIN(v.x) AS min_value, MAX(v.x) AS max_value
FROM g LEFT JOIN v ON v.variable = g.variable AND v.sol BETWEEN g.sol_start AND g.sol_end
GROUP BY 1, 2, 3

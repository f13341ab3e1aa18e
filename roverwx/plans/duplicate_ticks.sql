-- Clock ticks repeated within a sol, with the number of distinct whole rows among the copies.
WITH copies AS (
  SELECT CAST(sol AS INTEGER) AS sol, SCLK, COUNT(*) AS m
  FROM derived_env WHERE SCLK IS NOT NULL
  GROUP BY SCLK, SOLAR_ZENITHAL_ANGLE, PRESSURE, LOCAL_RELATIVE_HUMIDITY, HUMIDITY_LOCAL_TEMP, SURFACE_TEMPERATURE,
    UPWARD_LW_IRRADIANCE, DOWNWARD_LW_IRRADIANCE, HORIZONTAL_WIND_SPEED, WIND_DIRECTION, sol, LTST_datetime
)
SELECT sol, SCLK, SUM(m) AS n_rows, COUNT(*) AS n_distinct, COUNT(*) = 1 AS identical
FROM copies GROUP BY 1, 2 HAVING SUM(m) > 1

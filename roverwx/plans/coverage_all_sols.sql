-- Percent of each sol's rows carrying each derived measurement.
WITH c AS (
  SELECT CAST(sol AS INTEGER) AS sol, COUNT(*) AS n_rows,
    COUNT(SOLAR_ZENITHAL_ANGLE) AS SOLAR_ZENITHAL_ANGLE, COUNT(PRESSURE) AS PRESSURE,
    COUNT(LOCAL_RELATIVE_HUMIDITY) AS LOCAL_RELATIVE_HUMIDITY, COUNT(HUMIDITY_LOCAL_TEMP) AS HUMIDITY_LOCAL_TEMP,
    COUNT(SURFACE_TEMPERATURE) AS SURFACE_TEMPERATURE, COUNT(UPWARD_LW_IRRADIANCE) AS UPWARD_LW_IRRADIANCE,
    COUNT(DOWNWARD_LW_IRRADIANCE) AS DOWNWARD_LW_IRRADIANCE, COUNT(HORIZONTAL_WIND_SPEED) AS HORIZONTAL_WIND_SPEED,
    COUNT(WIND_DIRECTION) AS WIND_DIRECTION
  FROM derived_env GROUP BY 1
)
SELECT sol, column_name, n_rows, n_present, 100.0 * n_present / n_rows AS pct
FROM c UNPIVOT (n_present FOR column_name IN (SOLAR_ZENITHAL_ANGLE, PRESSURE, LOCAL_RELATIVE_HUMIDITY,
  HUMIDITY_LOCAL_TEMP, SURFACE_TEMPERATURE, UPWARD_LW_IRRADIANCE, DOWNWARD_LW_IRRADIANCE, HORIZONTAL_WIND_SPEED,
  WIND_DIRECTION))

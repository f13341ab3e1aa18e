-- Per sol mean and non-null count of every derived measurement.
SELECT CAST(sol AS INTEGER) AS sol, COUNT(*) AS n_rows,
  AVG(CAST(SOLAR_ZENITHAL_ANGLE AS DOUBLE)) AS mean_SOLAR_ZENITHAL_ANGLE, COUNT(SOLAR_ZENITHAL_ANGLE) AS n_SOLAR_ZENITHAL_ANGLE,
  AVG(CAST(PRESSURE AS DOUBLE)) AS mean_PRESSURE, COUNT(PRESSURE) AS n_PRESSURE,
  AVG(CAST(LOCAL_RELATIVE_HUMIDITY AS DOUBLE)) AS mean_LOCAL_RELATIVE_HUMIDITY, COUNT(LOCAL_RELATIVE_HUMIDITY) AS n_LOCAL_RELATIVE_HUMIDITY,
  AVG(CAST(HUMIDITY_LOCAL_TEMP AS DOUBLE)) AS mean_HUMIDITY_LOCAL_TEMP, COUNT(HUMIDITY_LOCAL_TEMP) AS n_HUMIDITY_LOCAL_TEMP,
  AVG(CAST(SURFACE_TEMPERATURE AS DOUBLE)) AS mean_SURFACE_TEMPERATURE, COUNT(SURFACE_TEMPERATURE) AS n_SURFACE_TEMPERATURE,
  AVG(CAST(UPWARD_LW_IRRADIANCE AS DOUBLE)) AS mean_UPWARD_LW_IRRADIANCE, COUNT(UPWARD_LW_IRRADIANCE) AS n_UPWARD_LW_IRRADIANCE,
  AVG(CAST(DOWNWARD_LW_IRRADIANCE AS DOUBLE)) AS mean_DOWNWARD_LW_IRRADIANCE, COUNT(DOWNWARD_LW_IRRADIANCE) AS n_DOWNWARD_LW_IRRADIANCE,
  AVG(CAST(HORIZONTAL_WIND_SPEED AS DOUBLE)) AS mean_HORIZONTAL_WIND_SPEED, COUNT(HORIZONTAL_WIND_SPEED) AS n_HORIZONTAL_WIND_SPEED,
  AVG(CAST(WIND_DIRECTION AS DOUBLE)) AS mean_WIND_DIRECTION, COUNT(WIND_DIRECTION) AS n_WIND_DIRECTION
FROM derived_env GROUP BY 1

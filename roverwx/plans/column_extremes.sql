-- Non-null count, min and max (as double) of every numeric column of both stored tables.
WITH d AS (
  SELECT column_name, CAST(v AS DOUBLE) AS v FROM (
    SELECT CAST(SCLK AS DOUBLE) AS SCLK, CAST(SOLAR_ZENITHAL_ANGLE AS DOUBLE) AS SOLAR_ZENITHAL_ANGLE,
      CAST(PRESSURE AS DOUBLE) AS PRESSURE, CAST(LOCAL_RELATIVE_HUMIDITY AS DOUBLE) AS LOCAL_RELATIVE_HUMIDITY,
      CAST(HUMIDITY_LOCAL_TEMP AS DOUBLE) AS HUMIDITY_LOCAL_TEMP, CAST(SURFACE_TEMPERATURE AS DOUBLE) AS SURFACE_TEMPERATURE,
      CAST(UPWARD_LW_IRRADIANCE AS DOUBLE) AS UPWARD_LW_IRRADIANCE,
      CAST(DOWNWARD_LW_IRRADIANCE AS DOUBLE) AS DOWNWARD_LW_IRRADIANCE,
      CAST(HORIZONTAL_WIND_SPEED AS DOUBLE) AS HORIZONTAL_WIND_SPEED, CAST(WIND_DIRECTION AS DOUBLE) AS WIND_DIRECTION,
      CAST(sol AS DOUBLE) AS sol FROM derived_env)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (SCLK, SOLAR_ZENITHAL_ANGLE, PRESSURE, LOCAL_RELATIVE_HUMIDITY,
    HUMIDITY_LOCAL_TEMP, SURFACE_TEMPERATURE, UPWARD_LW_IRRADIANCE, DOWNWARD_LW_IRRADIANCE, HORIZONTAL_WIND_SPEED,
    WIND_DIRECTION, sol))
), c AS (
  SELECT column_name, CAST(v AS DOUBLE) AS v FROM (
    SELECT CAST(COLUMNS(* EXCLUDE (LMST_ats_datetime, LTST_ats_datetime, LMST_rds, LTST_rds)) AS DOUBLE)
    FROM calibrated_env)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT 'derived_env' AS table_name, column_name, COUNT(v) AS n_non_null, MIN(v) AS min_value, MAX(v) AS max_value
FROM d GROUP BY 2
UNION ALL
SELECT 'calibrated_env', column_name, COUNT(v), MIN(v), MAX(v) FROM c GROUP BY 2

-- Per sol and companion sensor: ticks carrying none of the sensor's readings (NaN is missing).
WITH c AS (
  SELECT CAST(sol AS INTEGER) AS sol, COUNT(*) AS n_ticks,
    COUNT(*) FILTER (WHERE (PRESSURE IS NULL OR isnan(PRESSURE))) AS PS,
    COUNT(*) FILTER (WHERE (LOCAL_RELATIVE_HUMIDITY IS NULL OR isnan(LOCAL_RELATIVE_HUMIDITY))
                       AND (HUMIDITY_LOCAL_TEMP IS NULL OR isnan(HUMIDITY_LOCAL_TEMP))) AS RHS,
    COUNT(*) FILTER (WHERE (SURFACE_TEMPERATURE IS NULL OR isnan(SURFACE_TEMPERATURE))
                       AND (UPWARD_LW_IRRADIANCE IS NULL OR isnan(UPWARD_LW_IRRADIANCE))
                       AND (DOWNWARD_LW_IRRADIANCE IS NULL OR isnan(DOWNWARD_LW_IRRADIANCE))) AS TIRS,
    COUNT(*) FILTER (WHERE (HORIZONTAL_WIND_SPEED IS NULL OR isnan(HORIZONTAL_WIND_SPEED))
                       AND (WIND_DIRECTION IS NULL OR isnan(WIND_DIRECTION))) AS WS
  FROM derived_env GROUP BY 1
)
SELECT sol, sensor, n_ticks, n_missing, 100.0 * n_missing / n_ticks AS pct_missing,
  CASE WHEN n_missing = n_ticks THEN 'absent' WHEN n_missing > 0 THEN 'partial' ELSE 'complete' END AS status
FROM c UNPIVOT (n_missing FOR sensor IN (PS, RHS, TIRS, WS))

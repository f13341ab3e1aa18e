-- 100-bin equal-width histogram of every derived measurement.
WITH v AS (
  SELECT column_name, CAST(x AS DOUBLE) AS x FROM (
    SELECT SOLAR_ZENITHAL_ANGLE, PRESSURE, LOCAL_RELATIVE_HUMIDITY, HUMIDITY_LOCAL_TEMP, SURFACE_TEMPERATURE,
           UPWARD_LW_IRRADIANCE, DOWNWARD_LW_IRRADIANCE, HORIZONTAL_WIND_SPEED, WIND_DIRECTION FROM derived_env)
  UNPIVOT (x FOR column_name IN (SOLAR_ZENITHAL_ANGLE, PRESSURE, LOCAL_RELATIVE_HUMIDITY, HUMIDITY_LOCAL_TEMP,
    SURFACE_TEMPERATURE, UPWARD_LW_IRRADIANCE, DOWNWARD_LW_IRRADIANCE, HORIZONTAL_WIND_SPEED, WIND_DIRECTION))
), r AS (
  SELECT column_name,
    CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
    CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi
  FROM v GROUP BY 1
), b AS (
  SELECT v.column_name, LEAST(GREATEST(CAST(floor((v.x - r.lo) / ((r.hi - r.lo) / 100)) AS INTEGER), 0), 99) AS bin
  FROM v JOIN r USING (column_name)
)
SELECT r.column_name, CAST(i.bin AS INTEGER) AS bin, r.lo + i.bin * ((r.hi - r.lo) / 100) AS lo,
       r.lo + (i.bin + 1) * ((r.hi - r.lo) / 100) AS hi,
       (SELECT COUNT(*) FROM b WHERE b.column_name = r.column_name AND b.bin = i.bin) AS n
FROM r CROSS JOIN range(100) i(bin)

-- Vapour pressure, water content and humidity at the ground per sol.
WITH readings AS (
  SELECT CAST(sol AS INTEGER) AS sol, CAST(LOCAL_RELATIVE_HUMIDITY AS DOUBLE) AS h, CAST(HUMIDITY_LOCAL_TEMP AS DOUBLE) AS t,
         CAST(PRESSURE AS DOUBLE) AS p, CASE WHEN NOT isnan(SURFACE_TEMPERATURE) AND SURFACE_TEMPERATURE > 110 THEN CAST(SURFACE_TEMPERATURE AS DOUBLE) END AS u
  FROM derived_env
  WHERE NOT isnan(LOCAL_RELATIVE_HUMIDITY) AND NOT isnan(HUMIDITY_LOCAL_TEMP) AND HUMIDITY_LOCAL_TEMP > 110 AND PRESSURE > 0 AND PRESSURE < 2000),
vapour AS (SELECT *, h / 100 * exp(9.550426 - 5723.265 / t + 3.53068 * ln(t) - 0.00728332 * t) AS e FROM readings)
SELECT sol, COUNT(*) AS n, AVG(e) AS mean_vapour_pressure, AVG(1000000 * e / p) AS mean_ppm, COUNT(u) AS n_surface,
       MAX(100 * e / exp(9.550426 - 5723.265 / u + 3.53068 * ln(u) - 0.00728332 * u)) AS max_ground_humidity
FROM vapour GROUP BY sol

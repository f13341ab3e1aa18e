-- Per sol min, max and range of air temperature in Celsius.
SELECT CAST(sol AS INTEGER) AS sol, COUNT(t) AS n, MIN(t) AS min_temp_c, MAX(t) AS max_temp_c, MAX(t) - MIN(t) AS range_c
FROM (SELECT sol, CAST(ATS_LOCAL_TEMP1 AS DOUBLE) - 273.15 AS t FROM calibrated_env)
GROUP BY 1 HAVING COUNT(t) > 0

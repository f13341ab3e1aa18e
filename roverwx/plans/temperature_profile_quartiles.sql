-- Exact quartiles of air temperature (Celsius) over sols 1183-1336.
SELECT COUNT(t) AS n, quantile_cont(t, 0.25) AS q1, quantile_cont(t, 0.5) AS median, quantile_cont(t, 0.75) AS q3
FROM (SELECT CAST(ATS_LOCAL_TEMP1 AS DOUBLE) - 273.15 AS t FROM calibrated_env WHERE sol BETWEEN 1183 AND 1336)
WHERE t IS NOT NULL

-- Per sol min, max and amplitude of pressures strictly between 0 and 2000.
SELECT CAST(sol AS INTEGER) AS sol, COUNT(p) AS n, MIN(p) AS min_pressure, MAX(p) AS max_pressure,
       MAX(p) - MIN(p) AS amplitude
FROM (SELECT sol, CASE WHEN PRESSURE > 0 AND PRESSURE < 2000 THEN CAST(PRESSURE AS DOUBLE) END AS p FROM derived_env)
GROUP BY 1 HAVING COUNT(p) > 0

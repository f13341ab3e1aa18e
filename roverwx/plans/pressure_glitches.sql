-- Per sol counts of sentinel (>= 2000), zero and missing pressures, for sols with a glitch.
SELECT CAST(sol AS INTEGER) AS sol, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE PRESSURE >= 2000) AS n_sentinel,
       COUNT(*) FILTER (WHERE PRESSURE = 0) AS n_zero,
       COUNT(*) FILTER (WHERE PRESSURE IS NULL) AS n_null
FROM derived_env GROUP BY 1
HAVING COUNT(*) FILTER (WHERE PRESSURE >= 2000) + COUNT(*) FILTER (WHERE PRESSURE = 0) > 0

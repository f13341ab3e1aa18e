-- Sols with rows in exactly one of the two stored tables.
WITH d AS (SELECT CAST(sol AS INTEGER) AS sol, COUNT(*) AS n FROM derived_env GROUP BY 1),
     c AS (SELECT CAST(sol AS INTEGER) AS sol, COUNT(*) AS n FROM calibrated_env GROUP BY 1)
SELECT COALESCE(d.sol, c.sol) AS sol,
       CASE WHEN d.sol IS NOT NULL THEN 'derived' ELSE 'calibrated' END AS present_in,
       COALESCE(d.n, c.n) AS n_rows
FROM d FULL OUTER JOIN c ON d.sol = c.sol
WHERE d.sol IS NULL OR c.sol IS NULL

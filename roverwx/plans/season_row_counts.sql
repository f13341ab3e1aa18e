-- Rows and distinct sols of each stored table per season (closed intervals).
WITH t AS (
  SELECT 'derived_env' AS table_name, CAST(sol AS INTEGER) AS sol FROM derived_env
  UNION ALL SELECT 'calibrated_env', CAST(sol AS INTEGER) FROM calibrated_env
), g AS (
  SELECT tn.table_name, c.season, c.ord, c.sol_start, c.sol_end
  FROM season_calendar c CROSS JOIN (VALUES ('derived_env'), ('calibrated_env')) tn(table_name)
)
SELECT g.table_name, g.season, g.ord, COUNT(t.sol) AS n_rows, COUNT(DISTINCT t.sol) AS n_sols
FROM g LEFT JOIN t ON t.table_name = g.table_name AND t.sol BETWEEN g.sol_start AND g.sol_end
GROUP BY 1, 2, 3

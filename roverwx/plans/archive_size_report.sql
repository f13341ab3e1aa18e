-- Files and bytes per level and sensor; everything else under 'other'.
WITH t AS (
  SELECT CASE WHEN regexp_matches(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$')
              THEN regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 2)
              ELSE 'other' END AS level,
         CASE WHEN regexp_matches(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$')
              THEN regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 3)
              ELSE 'other' END AS sensor,
         COALESCE(bytes, 0) AS bytes
  FROM product_files
)
SELECT level, sensor, COUNT(*) AS n_files, CAST(SUM(bytes) AS BIGINT) AS bytes, SUM(bytes) / 1073741824.0 AS gib
FROM t GROUP BY 1, 2

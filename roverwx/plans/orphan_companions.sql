-- Companion files with no anchor of their level in the same folder and sol.
WITH m AS (
  SELECT path, dir, bytes,
    CAST(regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 1) AS INTEGER) AS sol,
    regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 2) AS level,
    regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 3) AS sensor
  FROM product_files WHERE regexp_matches(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$')
)
SELECT c.path, c.sol, c.level, c.sensor, c.bytes
FROM m c
WHERE ((c.level = 'DER' AND c.sensor IN ('PS', 'RHS', 'TIRS', 'WS')) OR (c.level = 'CAL' AND c.sensor = 'RDS'))
  AND NOT EXISTS (
    SELECT 1 FROM m a WHERE a.dir = c.dir AND a.sol = c.sol AND a.level = c.level
      AND ((a.level = 'DER' AND a.sensor = 'ANCILLARY') OR (a.level = 'CAL' AND a.sensor = 'ATS')))

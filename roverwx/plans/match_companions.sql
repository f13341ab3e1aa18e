-- For every anchor (DER ANCILLARY, CAL ATS), the greatest-named companion per sensor in its folder.
WITH a AS (
  SELECT path AS anchor_path, dir, string_split(file_name, '__')[2] AS tok,
    regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 2) AS level
  FROM product_files
  WHERE regexp_matches(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$')
    AND ((regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 2) = 'DER'
          AND regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 3) = 'ANCILLARY')
      OR (regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 2) = 'CAL'
          AND regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 3) = 'ATS'))
), s AS (
  SELECT * FROM (VALUES ('DER', 'PS'), ('DER', 'RHS'), ('DER', 'TIRS'), ('DER', 'WS'), ('CAL', 'RDS')) v(level, sensor)
), g AS (SELECT a.*, s.sensor FROM a JOIN s USING (level)),
c AS (
  SELECT g.anchor_path, g.sensor, COUNT(f.path) AS n, arg_max(f.path, f.file_name) AS companion_path
  FROM g LEFT JOIN product_files f ON f.dir = g.dir AND starts_with(f.file_name, 'WE__' || g.tok)
    AND regexp_matches(f.file_name, g.level || '_' || g.sensor || '.*P.*\.CSV$')
  GROUP BY 1, 2
)
SELECT g.anchor_path, CAST(CAST(g.tok AS DOUBLE) AS INTEGER) AS sol, g.sensor, c.companion_path,
       c.n AS n_candidates
FROM g JOIN c USING (anchor_path, sensor)

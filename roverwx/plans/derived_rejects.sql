-- Chosen derived files that consolidation rejects, with the first failing check.
WITH anchors AS (
  SELECT path AS anchor_path, dir, string_split(file_name, '__')[2] AS tok, file_name, header
  FROM product_files WHERE regexp_matches(file_name, '^.*DER_ANCILLARY.*P.*\.CSV$')
), best AS (
  SELECT a.anchor_path, s.sensor, MAX(f.file_name) AS cname
  FROM anchors a CROSS JOIN (VALUES ('PS'), ('RHS'), ('TIRS'), ('WS')) s(sensor)
  JOIN product_files f ON f.dir = a.dir AND starts_with(f.file_name, 'WE__' || a.tok)
    AND regexp_matches(f.file_name, 'DER_' || s.sensor || '.*P.*\.CSV$')
  GROUP BY 1, 2
), files AS (
  SELECT anchor_path, 'ANCILLARY' AS sensor, anchor_path AS path, file_name, header FROM anchors
  UNION ALL
  SELECT b.anchor_path, b.sensor, f.path, f.file_name, f.header
  FROM best b JOIN anchors a USING (anchor_path) JOIN product_files f ON f.dir = a.dir AND f.file_name = b.cname
), raw AS (
  SELECT path, SCLK FROM der_ancillary UNION ALL SELECT path, SCLK FROM der_ps UNION ALL SELECT path, SCLK FROM der_rhs
  UNION ALL SELECT path, SCLK FROM der_tirs UNION ALL SELECT path, SCLK FROM der_ws
), bad AS (
  SELECT path, bool_or(SCLK IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(SCLK, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(SCLK, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) AS bad FROM raw GROUP BY 1
), named AS (SELECT files.*, list_transform(string_split(header, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS nm FROM files),
checked AS (
  SELECT n.anchor_path, n.sensor, n.path, n.file_name, n.header, n.nm,
    CASE WHEN n.header IS NULL THEN 'empty'
         WHEN NOT list_contains(n.nm, 'SCLK') THEN 'no_clock'
         WHEN n.sensor = 'ANCILLARY' AND NOT (list_contains(n.nm, 'SOLAR_ZENITHAL_ANGLE') AND list_contains(n.nm, 'LTST'))
           THEN 'missing_column'
         WHEN n.sensor = 'PS' AND NOT list_contains(n.nm, 'PRESSURE') THEN 'missing_column'
         WHEN n.sensor = 'RHS' AND NOT (list_contains(n.nm, 'LOCAL_RELATIVE_HUMIDITY')
           AND list_contains(n.nm, 'HUMIDITY_LOCAL_TEMP')) THEN 'missing_column'
         WHEN n.sensor = 'WS' AND NOT (list_contains(n.nm, 'HORIZONTAL_WIND_SPEED')
           AND list_contains(n.nm, 'WIND_DIRECTION')) THEN 'missing_column'
         WHEN n.sensor = 'TIRS' AND NOT (list_contains(n.nm, 'SURFACE_TEMPERATURE')
           OR list_contains(n.nm, 'UPWARD_LW_IRRADIANCE') OR list_contains(n.nm, 'DOWNWARD_LW_IRRADIANCE'))
           THEN 'missing_column'
         WHEN COALESCE(b.bad, false) THEN 'bad_clock' END AS reason
  FROM named n LEFT JOIN bad b USING (path)
)
SELECT DISTINCT path, string_split(file_name, '__')[2] AS sol, sensor, reason FROM checked WHERE reason IS NOT NULL

-- Derived anchors left-joined on the clock to their chosen PS, RHS, TIRS and WS files.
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
), good AS (
  SELECT anchor_path, tok FROM anchors WHERE anchor_path NOT IN (
    SELECT anchor_path FROM checked WHERE reason IS NOT NULL AND sensor IN ('ANCILLARY', 'PS', 'RHS', 'WS'))
), arows AS (
  SELECT g.anchor_path, g.tok, CASE WHEN regexp_matches(regexp_replace(r.SCLK, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(r.SCLK, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS clk, r.LTST, CAST(r.SOLAR_ZENITHAL_ANGLE AS DOUBLE) AS SOLAR_ZENITHAL_ANGLE
  FROM der_ancillary r JOIN good g ON r.path = g.anchor_path
), ps AS (
  SELECT k.anchor_path, CASE WHEN regexp_matches(regexp_replace(r.SCLK, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(r.SCLK, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS clk, CASE WHEN list_contains(k.nm, 'PRESSURE') THEN CAST(r.PRESSURE AS DOUBLE) END AS PRESSURE
  FROM der_ps r JOIN checked k ON k.path = r.path AND k.sensor = 'PS' AND k.reason IS NULL
),
rhs AS (
  SELECT k.anchor_path, CASE WHEN regexp_matches(regexp_replace(r.SCLK, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(r.SCLK, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS clk, CASE WHEN list_contains(k.nm, 'LOCAL_RELATIVE_HUMIDITY') THEN CAST(r.LOCAL_RELATIVE_HUMIDITY AS DOUBLE) END AS LOCAL_RELATIVE_HUMIDITY, CASE WHEN list_contains(k.nm, 'HUMIDITY_LOCAL_TEMP') THEN CAST(r.HUMIDITY_LOCAL_TEMP AS DOUBLE) END AS HUMIDITY_LOCAL_TEMP
  FROM der_rhs r JOIN checked k ON k.path = r.path AND k.sensor = 'RHS' AND k.reason IS NULL
),
tirs AS (
  SELECT k.anchor_path, CASE WHEN regexp_matches(regexp_replace(r.SCLK, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(r.SCLK, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS clk, CASE WHEN list_contains(k.nm, 'SURFACE_TEMPERATURE') THEN CAST(r.SURFACE_TEMPERATURE AS DOUBLE) END AS SURFACE_TEMPERATURE, CASE WHEN list_contains(k.nm, 'UPWARD_LW_IRRADIANCE') THEN CAST(r.UPWARD_LW_IRRADIANCE AS DOUBLE) END AS UPWARD_LW_IRRADIANCE, CASE WHEN list_contains(k.nm, 'DOWNWARD_LW_IRRADIANCE') THEN CAST(r.DOWNWARD_LW_IRRADIANCE AS DOUBLE) END AS DOWNWARD_LW_IRRADIANCE
  FROM der_tirs r JOIN checked k ON k.path = r.path AND k.sensor = 'TIRS' AND k.reason IS NULL
),
ws AS (
  SELECT k.anchor_path, CASE WHEN regexp_matches(regexp_replace(r.SCLK, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(r.SCLK, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS clk, CASE WHEN (CASE WHEN list_contains(k.nm, 'HORIZONTAL_WIND_SPEED') THEN CAST(r.HORIZONTAL_WIND_SPEED AS DOUBLE) END) = 999999999 THEN NULL ELSE (CASE WHEN list_contains(k.nm, 'HORIZONTAL_WIND_SPEED') THEN CAST(r.HORIZONTAL_WIND_SPEED AS DOUBLE) END) END AS HORIZONTAL_WIND_SPEED, CASE WHEN (CASE WHEN list_contains(k.nm, 'WIND_DIRECTION') THEN CAST(r.WIND_DIRECTION AS DOUBLE) END) = 999999999 THEN NULL ELSE (CASE WHEN list_contains(k.nm, 'WIND_DIRECTION') THEN CAST(r.WIND_DIRECTION AS DOUBLE) END) END AS WIND_DIRECTION
  FROM der_ws r JOIN checked k ON k.path = r.path AND k.sensor = 'WS' AND k.reason IS NULL
),
rows AS (
  SELECT a.clk AS SCLK, a.LTST, a.SOLAR_ZENITHAL_ANGLE, ps.PRESSURE, rhs.LOCAL_RELATIVE_HUMIDITY,
    rhs.HUMIDITY_LOCAL_TEMP, tirs.SURFACE_TEMPERATURE, tirs.UPWARD_LW_IRRADIANCE, tirs.DOWNWARD_LW_IRRADIANCE,
    ws.HORIZONTAL_WIND_SPEED, ws.WIND_DIRECTION, a.tok AS sol
  FROM arows a
  LEFT JOIN ps ON ps.anchor_path = a.anchor_path AND ps.clk IS NOT DISTINCT FROM a.clk
  LEFT JOIN rhs ON rhs.anchor_path = a.anchor_path AND rhs.clk IS NOT DISTINCT FROM a.clk
  LEFT JOIN tirs ON tirs.anchor_path = a.anchor_path AND tirs.clk IS NOT DISTINCT FROM a.clk
  LEFT JOIN ws ON ws.anchor_path = a.anchor_path AND ws.clk IS NOT DISTINCT FROM a.clk
)
SELECT * FROM rows

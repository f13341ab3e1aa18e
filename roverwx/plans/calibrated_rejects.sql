-- Chosen calibrated files that consolidation rejects, with the first failing check.
WITH anchors AS (
  SELECT path AS anchor_path, dir, string_split(file_name, '__')[2] AS tok, file_name, header
  FROM product_files WHERE regexp_matches(file_name, '^.*CAL_ATS.*P.*\.CSV$')
), best AS (
  SELECT a.anchor_path, MAX(f.file_name) AS cname
  FROM anchors a JOIN product_files f ON f.dir = a.dir AND starts_with(f.file_name, 'WE__' || a.tok)
    AND regexp_matches(f.file_name, 'CAL_RDS.*P.*\.CSV$')
  GROUP BY 1
), files AS (
  SELECT anchor_path, 'ATS' AS sensor, anchor_path AS path, file_name, header FROM anchors
  UNION ALL
  SELECT b.anchor_path, 'RDS', f.path, f.file_name, f.header
  FROM best b JOIN anchors a USING (anchor_path) JOIN product_files f ON f.dir = a.dir AND f.file_name = b.cname
), raw AS (SELECT path, SCLK FROM cal_ats UNION ALL SELECT path, SCLK FROM cal_rds),
bad AS (SELECT path, bool_or(SCLK IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(SCLK, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(SCLK, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) AS bad FROM raw GROUP BY 1),
checked AS (
  SELECT f.anchor_path, f.sensor, f.path, f.file_name,
    CASE WHEN f.header IS NULL THEN 'empty'
         WHEN NOT list_contains(list_transform(string_split(f.header, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), 'SCLK') THEN 'no_clock'
         WHEN COALESCE(b.bad, false) THEN 'bad_clock' END AS reason
  FROM files f LEFT JOIN bad b USING (path)
)
SELECT DISTINCT path, string_split(file_name, '__')[2] AS sol, sensor, reason FROM checked WHERE reason IS NOT NULL

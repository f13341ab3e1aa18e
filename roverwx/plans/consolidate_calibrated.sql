-- ATS anchors full-outer-joined on the clock to their chosen RDS files.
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
), good AS (
  SELECT anchor_path, tok FROM anchors WHERE anchor_path NOT IN (SELECT anchor_path FROM checked WHERE reason IS NOT NULL)
), ats AS (
  SELECT g.anchor_path, g.tok, CASE WHEN regexp_matches(regexp_replace(r.SCLK, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(r.SCLK, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS clk, r.LMST AS LMST_ats, r.LTST AS LTST_ats, CAST(r.ATS_LOCAL_TEMP1 AS DOUBLE) AS ATS_LOCAL_TEMP1, CAST(r.ATS_LOCAL_TEMP2 AS DOUBLE) AS ATS_LOCAL_TEMP2, CAST(r.ATS_LOCAL_TEMP3 AS DOUBLE) AS ATS_LOCAL_TEMP3, CAST(r.ATS_DIAG AS DOUBLE) AS ATS_DIAG
  FROM cal_ats r JOIN good g ON r.path = g.anchor_path
), rds AS (
  SELECT g.anchor_path, g.tok, CASE WHEN regexp_matches(regexp_replace(r.SCLK, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(r.SCLK, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS clk, r.LMST AS LMST_rds, r.LTST AS LTST_rds, CAST(r.RDS_TOP_1 AS DOUBLE) AS RDS_TOP_1, CAST(r.RDS_TOP_2 AS DOUBLE) AS RDS_TOP_2, CAST(r.RDS_TOP_3 AS DOUBLE) AS RDS_TOP_3, CAST(r.RDS_TOP_4 AS DOUBLE) AS RDS_TOP_4, CAST(r.RDS_TOP_5 AS DOUBLE) AS RDS_TOP_5, CAST(r.RDS_TOP_6 AS DOUBLE) AS RDS_TOP_6, CAST(r.RDS_TOP_7 AS DOUBLE) AS RDS_TOP_7, CAST(r.RDS_TOP_8 AS DOUBLE) AS RDS_TOP_8, CAST(r.RDS_LAT_1 AS DOUBLE) AS RDS_LAT_1, CAST(r.RDS_LAT_2 AS DOUBLE) AS RDS_LAT_2, CAST(r.RDS_LAT_3 AS DOUBLE) AS RDS_LAT_3, CAST(r.RDS_LAT_4 AS DOUBLE) AS RDS_LAT_4, CAST(r.RDS_LAT_5 AS DOUBLE) AS RDS_LAT_5, CAST(r.RDS_LAT_6 AS DOUBLE) AS RDS_LAT_6, CAST(r.RDS_LAT_7 AS DOUBLE) AS RDS_LAT_7, CAST(r.RDS_LAT_8 AS DOUBLE) AS RDS_LAT_8, CAST(r.RDS_DIAG AS DOUBLE) AS RDS_DIAG
  FROM cal_rds r JOIN checked k ON k.path = r.path AND k.sensor = 'RDS' AND k.reason IS NULL
  JOIN good g ON g.anchor_path = k.anchor_path
), rows AS (
  SELECT COALESCE(a.clk, r.clk) AS SCLK, a.LMST_ats, a.LTST_ats, a.ATS_LOCAL_TEMP1, a.ATS_LOCAL_TEMP2, a.ATS_LOCAL_TEMP3, a.ATS_DIAG,
    r.LMST_rds, r.LTST_rds, r.RDS_TOP_1, r.RDS_TOP_2, r.RDS_TOP_3, r.RDS_TOP_4, r.RDS_TOP_5, r.RDS_TOP_6, r.RDS_TOP_7, r.RDS_TOP_8, r.RDS_LAT_1, r.RDS_LAT_2, r.RDS_LAT_3, r.RDS_LAT_4, r.RDS_LAT_5, r.RDS_LAT_6, r.RDS_LAT_7, r.RDS_LAT_8, r.RDS_DIAG, COALESCE(a.tok, r.tok) AS sol
  FROM ats a FULL OUTER JOIN rds r ON a.anchor_path = r.anchor_path AND a.clk IS NOT DISTINCT FROM r.clk
)
SELECT * FROM rows

-- Per raw product file: rows, missing clocks, unreadable clocks, fractional clocks and clock range.
WITH u AS (
  SELECT path, SCLK FROM der_ancillary UNION ALL SELECT path, SCLK FROM der_ps
  UNION ALL SELECT path, SCLK FROM der_rhs UNION ALL SELECT path, SCLK FROM der_tirs
  UNION ALL SELECT path, SCLK FROM der_ws UNION ALL SELECT path, SCLK FROM cal_ats
  UNION ALL SELECT path, SCLK FROM cal_rds
), p AS (
  SELECT path, SCLK,
    CASE WHEN regexp_matches(trim(SCLK, E' \t\r\n\f\x0B'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trim(SCLK, E' \t\r\n\f\x0B') AS DOUBLE) END AS v
  FROM u
)
SELECT path, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE SCLK IS NULL) AS n_null,
  COUNT(*) FILTER (WHERE SCLK IS NOT NULL AND v IS NULL) AS n_bad,
  COUNT(*) FILTER (WHERE v IS NOT NULL AND v <> floor(v)) AS n_fraction,
  MIN(v) AS min_clock, MAX(v) AS max_clock
FROM p GROUP BY 1

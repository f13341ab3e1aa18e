-- Each season's mean pressure and air temperature in year 1 and year 2.
WITH cal AS (
  SELECT season, sol_start, sol_end, regexp_extract(season, '^(.*) Year ([0-9]+)$', 1) AS season_name,
         CAST(regexp_extract(season, '^(.*) Year ([0-9]+)$', 2) AS INTEGER) AS year
  FROM season_calendar
), p AS (
  SELECT cal.season_name, cal.year, AVG(CAST(d.PRESSURE AS DOUBLE)) AS m
  FROM cal JOIN derived_env d ON d.sol BETWEEN cal.sol_start AND cal.sol_end
  WHERE d.PRESSURE < 2000 GROUP BY 1, 2
), t AS (
  SELECT cal.season_name, cal.year, AVG(CAST(c.ATS_LOCAL_TEMP1 AS DOUBLE) - 273.15) AS m
  FROM cal JOIN calibrated_env c ON c.sol BETWEEN cal.sol_start AND cal.sol_end
  WHERE c.ATS_LOCAL_TEMP1 IS NOT NULL GROUP BY 1, 2
), names AS (
  SELECT season_name FROM cal WHERE year IN (1, 2) GROUP BY 1 HAVING COUNT(DISTINCT year) = 2
)
SELECT n.season_name,
  p1.m AS pressure_y1, p2.m AS pressure_y2, p2.m - p1.m AS pressure_diff,
  t1.m AS temp_y1, t2.m AS temp_y2, t2.m - t1.m AS temp_diff
FROM names n
LEFT JOIN p p1 ON p1.season_name = n.season_name AND p1.year = 1
LEFT JOIN p p2 ON p2.season_name = n.season_name AND p2.year = 2
LEFT JOIN t t1 ON t1.season_name = n.season_name AND t1.year = 1
LEFT JOIN t t2 ON t2.season_name = n.season_name AND t2.year = 2

-- Completeness of four variables for twenty candidate sols, merging both tables on the clock.
WITH cand AS (
  SELECT * FROM (VALUES (2, 1), (1, 2), (3, 3), (0, 4), (4, 5), (5, 6), (6, 7), (7, 8), (8, 9), (37, 10), (41, 11),
    (45, 12), (47, 13), (51, 14), (53, 15), (57, 16), (61, 17), (63, 18), (67, 19), (75, 20)) t(sol, ord)
), d AS (SELECT * FROM derived_env WHERE sol IN (SELECT sol FROM cand)),
c AS (SELECT * FROM calibrated_env WHERE sol IN (SELECT sol FROM cand)),
m AS (
  SELECT COALESCE(d.sol, c.sol) AS sol, CAST(c.ATS_LOCAL_TEMP1 AS DOUBLE) - 273.15 AS temp_c,
         d.LOCAL_RELATIVE_HUMIDITY, d.HORIZONTAL_WIND_SPEED, d.DOWNWARD_LW_IRRADIANCE
  FROM d FULL OUTER JOIN c ON d.sol = c.sol AND d.SCLK IS NOT DISTINCT FROM c.SCLK
), agg AS (
  SELECT sol, COUNT(*) AS n_rows, COUNT(temp_c) AS temp_c, COUNT(LOCAL_RELATIVE_HUMIDITY) AS LOCAL_RELATIVE_HUMIDITY,
    COUNT(HORIZONTAL_WIND_SPEED) AS HORIZONTAL_WIND_SPEED, COUNT(DOWNWARD_LW_IRRADIANCE) AS DOWNWARD_LW_IRRADIANCE
  FROM m GROUP BY 1
), long AS (
  SELECT * FROM agg UNPIVOT (n_present FOR variable IN (temp_c, LOCAL_RELATIVE_HUMIDITY, HORIZONTAL_WIND_SPEED,
    DOWNWARD_LW_IRRADIANCE))
), grid AS (
  SELECT cand.sol, cand.ord, v.variable,
    EXISTS (SELECT 1 FROM d WHERE d.sol = cand.sol) AS has_d, EXISTS (SELECT 1 FROM c WHERE c.sol = cand.sol) AS has_c
  FROM cand CROSS JOIN (VALUES ('temp_c'), ('LOCAL_RELATIVE_HUMIDITY'), ('HORIZONTAL_WIND_SPEED'),
    ('DOWNWARD_LW_IRRADIANCE')) v(variable)
)
SELECT g.sol, g.ord, g.variable,
  CASE WHEN has_d AND has_c THEN l.n_rows END AS n_rows,
  CASE WHEN has_d AND has_c THEN l.n_present END AS n_present,
  CASE WHEN has_d AND has_c THEN round_even(100.0 * l.n_present / l.n_rows, 1) END AS pct,
  CASE WHEN has_d AND has_c THEN 'ok' WHEN has_c THEN 'no_derived' WHEN has_d THEN 'no_calibrated' ELSE 'no_data' END
    AS status
FROM grid g LEFT JOIN long l ON l.sol = g.sol AND l.variable = g.variable

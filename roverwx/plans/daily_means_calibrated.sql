-- Per sol mean air temperature (Celsius) and pooled sky / horizon irradiance.
WITH t AS (
  SELECT CAST(sol AS INTEGER) AS sol, CAST(ATS_LOCAL_TEMP1 AS DOUBLE) - 273.15 AS temp_c, * EXCLUDE (sol)
  FROM calibrated_env
), sky AS (
  SELECT sol, CAST(v AS DOUBLE) AS v FROM t
  UNPIVOT (v FOR ch IN (RDS_TOP_1, RDS_TOP_2, RDS_TOP_3, RDS_TOP_4, RDS_TOP_5, RDS_TOP_6, RDS_TOP_7, RDS_TOP_8))
), hor AS (
  SELECT sol, CAST(v AS DOUBLE) AS v FROM t
  UNPIVOT (v FOR ch IN (RDS_LAT_1, RDS_LAT_2, RDS_LAT_3, RDS_LAT_4, RDS_LAT_5, RDS_LAT_6, RDS_LAT_7, RDS_LAT_8))
), base AS (
  SELECT sol, COUNT(*) AS n_rows, AVG(temp_c) AS mean_temp_c, COUNT(temp_c) AS n_temp FROM t GROUP BY 1
)
SELECT b.sol, b.n_rows, b.mean_temp_c, b.n_temp,
       s.mean_sky, COALESCE(s.n_sky, 0) AS n_sky, h.mean_horizon, COALESCE(h.n_horizon, 0) AS n_horizon
FROM base b
LEFT JOIN (SELECT sol, AVG(v) AS mean_sky, COUNT(v) AS n_sky FROM sky GROUP BY 1) s USING (sol)
LEFT JOIN (SELECT sol, AVG(v) AS mean_horizon, COUNT(v) AS n_horizon FROM hor GROUP BY 1) h USING (sol)

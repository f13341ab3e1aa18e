-- The best row of each table at every clock tick, side by side.
WITH derived AS (
  SELECT *, COUNT(*) OVER (PARTITION BY sol, SCLK) AS n,
         ROW_NUMBER() OVER (PARTITION BY sol, SCLK ORDER BY (SOLAR_ZENITHAL_ANGLE IS NOT NULL)::INT + (PRESSURE IS NOT NULL)::INT + (LOCAL_RELATIVE_HUMIDITY IS NOT NULL)::INT + (HUMIDITY_LOCAL_TEMP IS NOT NULL)::INT + (SURFACE_TEMPERATURE IS NOT NULL)::INT + (UPWARD_LW_IRRADIANCE IS NOT NULL)::INT + (DOWNWARD_LW_IRRADIANCE IS NOT NULL)::INT + (HORIZONTAL_WIND_SPEED IS NOT NULL)::INT + (WIND_DIRECTION IS NOT NULL)::INT DESC,
           SOLAR_ZENITHAL_ANGLE DESC NULLS LAST, PRESSURE DESC NULLS LAST, LOCAL_RELATIVE_HUMIDITY DESC NULLS LAST, HUMIDITY_LOCAL_TEMP DESC NULLS LAST, SURFACE_TEMPERATURE DESC NULLS LAST, UPWARD_LW_IRRADIANCE DESC NULLS LAST, DOWNWARD_LW_IRRADIANCE DESC NULLS LAST, HORIZONTAL_WIND_SPEED DESC NULLS LAST, WIND_DIRECTION DESC NULLS LAST, LTST_datetime DESC NULLS LAST) AS place
  FROM (SELECT sol, SCLK, CASE WHEN NOT isnan(SOLAR_ZENITHAL_ANGLE) THEN SOLAR_ZENITHAL_ANGLE END AS SOLAR_ZENITHAL_ANGLE,
         CASE WHEN PRESSURE > 0 AND PRESSURE < 2000 THEN PRESSURE END AS PRESSURE,
         CASE WHEN NOT isnan(LOCAL_RELATIVE_HUMIDITY) THEN LOCAL_RELATIVE_HUMIDITY END AS LOCAL_RELATIVE_HUMIDITY,
         CASE WHEN NOT isnan(HUMIDITY_LOCAL_TEMP) THEN HUMIDITY_LOCAL_TEMP END AS HUMIDITY_LOCAL_TEMP,
         CASE WHEN NOT isnan(SURFACE_TEMPERATURE) THEN SURFACE_TEMPERATURE END AS SURFACE_TEMPERATURE,
         CASE WHEN NOT isnan(UPWARD_LW_IRRADIANCE) THEN UPWARD_LW_IRRADIANCE END AS UPWARD_LW_IRRADIANCE,
         CASE WHEN NOT isnan(DOWNWARD_LW_IRRADIANCE) THEN DOWNWARD_LW_IRRADIANCE END AS DOWNWARD_LW_IRRADIANCE,
         CASE WHEN NOT isnan(HORIZONTAL_WIND_SPEED) THEN HORIZONTAL_WIND_SPEED END AS HORIZONTAL_WIND_SPEED,
         CASE WHEN NOT isnan(WIND_DIRECTION) THEN WIND_DIRECTION END AS WIND_DIRECTION,
         LTST_datetime FROM derived_env WHERE NOT isnan(SCLK))),
calibrated AS (
  SELECT *, COUNT(*) OVER (PARTITION BY sol, SCLK) AS n,
         ROW_NUMBER() OVER (PARTITION BY sol, SCLK ORDER BY (ATS_LOCAL_TEMP1 IS NOT NULL)::INT + (ATS_LOCAL_TEMP2 IS NOT NULL)::INT + (ATS_LOCAL_TEMP3 IS NOT NULL)::INT + (RDS_TOP_1 IS NOT NULL)::INT + (RDS_TOP_2 IS NOT NULL)::INT + (RDS_TOP_3 IS NOT NULL)::INT + (RDS_TOP_4 IS NOT NULL)::INT + (RDS_TOP_5 IS NOT NULL)::INT + (RDS_TOP_6 IS NOT NULL)::INT + (RDS_TOP_7 IS NOT NULL)::INT + (RDS_TOP_8 IS NOT NULL)::INT + (RDS_LAT_1 IS NOT NULL)::INT + (RDS_LAT_2 IS NOT NULL)::INT + (RDS_LAT_3 IS NOT NULL)::INT + (RDS_LAT_4 IS NOT NULL)::INT + (RDS_LAT_5 IS NOT NULL)::INT + (RDS_LAT_6 IS NOT NULL)::INT + (RDS_LAT_7 IS NOT NULL)::INT + (RDS_LAT_8 IS NOT NULL)::INT DESC,
           ATS_LOCAL_TEMP1 DESC NULLS LAST, ATS_LOCAL_TEMP2 DESC NULLS LAST, ATS_LOCAL_TEMP3 DESC NULLS LAST, RDS_TOP_1 DESC NULLS LAST, RDS_TOP_2 DESC NULLS LAST, RDS_TOP_3 DESC NULLS LAST, RDS_TOP_4 DESC NULLS LAST, RDS_TOP_5 DESC NULLS LAST, RDS_TOP_6 DESC NULLS LAST, RDS_TOP_7 DESC NULLS LAST, RDS_TOP_8 DESC NULLS LAST, RDS_LAT_1 DESC NULLS LAST, RDS_LAT_2 DESC NULLS LAST, RDS_LAT_3 DESC NULLS LAST, RDS_LAT_4 DESC NULLS LAST, RDS_LAT_5 DESC NULLS LAST, RDS_LAT_6 DESC NULLS LAST, RDS_LAT_7 DESC NULLS LAST, RDS_LAT_8 DESC NULLS LAST, LMST_ats_datetime DESC NULLS LAST, LTST_ats_datetime DESC NULLS LAST, LMST_rds DESC NULLS LAST, LTST_rds DESC NULLS LAST) AS place
  FROM (SELECT sol, SCLK, CASE WHEN NOT isnan(ATS_LOCAL_TEMP1) THEN ATS_LOCAL_TEMP1 END AS ATS_LOCAL_TEMP1,
         CASE WHEN NOT isnan(ATS_LOCAL_TEMP2) THEN ATS_LOCAL_TEMP2 END AS ATS_LOCAL_TEMP2,
         CASE WHEN NOT isnan(ATS_LOCAL_TEMP3) THEN ATS_LOCAL_TEMP3 END AS ATS_LOCAL_TEMP3,
         CASE WHEN NOT isnan(RDS_TOP_1) THEN RDS_TOP_1 END AS RDS_TOP_1,
         CASE WHEN NOT isnan(RDS_TOP_2) THEN RDS_TOP_2 END AS RDS_TOP_2,
         CASE WHEN NOT isnan(RDS_TOP_3) THEN RDS_TOP_3 END AS RDS_TOP_3,
         CASE WHEN NOT isnan(RDS_TOP_4) THEN RDS_TOP_4 END AS RDS_TOP_4,
         CASE WHEN NOT isnan(RDS_TOP_5) THEN RDS_TOP_5 END AS RDS_TOP_5,
         CASE WHEN NOT isnan(RDS_TOP_6) THEN RDS_TOP_6 END AS RDS_TOP_6,
         CASE WHEN NOT isnan(RDS_TOP_7) THEN RDS_TOP_7 END AS RDS_TOP_7,
         CASE WHEN NOT isnan(RDS_TOP_8) THEN RDS_TOP_8 END AS RDS_TOP_8,
         CASE WHEN NOT isnan(RDS_LAT_1) THEN RDS_LAT_1 END AS RDS_LAT_1,
         CASE WHEN NOT isnan(RDS_LAT_2) THEN RDS_LAT_2 END AS RDS_LAT_2,
         CASE WHEN NOT isnan(RDS_LAT_3) THEN RDS_LAT_3 END AS RDS_LAT_3,
         CASE WHEN NOT isnan(RDS_LAT_4) THEN RDS_LAT_4 END AS RDS_LAT_4,
         CASE WHEN NOT isnan(RDS_LAT_5) THEN RDS_LAT_5 END AS RDS_LAT_5,
         CASE WHEN NOT isnan(RDS_LAT_6) THEN RDS_LAT_6 END AS RDS_LAT_6,
         CASE WHEN NOT isnan(RDS_LAT_7) THEN RDS_LAT_7 END AS RDS_LAT_7,
         CASE WHEN NOT isnan(RDS_LAT_8) THEN RDS_LAT_8 END AS RDS_LAT_8,
         LMST_ats_datetime, LTST_ats_datetime, LMST_rds, LTST_rds FROM calibrated_env WHERE NOT isnan(SCLK)))
SELECT sol, SCLK, COALESCE(d.n, 0) AS n_derived, COALESCE(c.n, 0) AS n_calibrated, d.* EXCLUDE (sol, SCLK, n, place), c.* EXCLUDE (sol, SCLK, n, place)
FROM (SELECT * FROM derived WHERE place = 1) d FULL JOIN (SELECT * FROM calibrated WHERE place = 1) c USING (sol, SCLK)

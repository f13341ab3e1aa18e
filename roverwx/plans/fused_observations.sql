-- Full outer join of the two stored tables on (clock, sol), missing clocks equal.
SELECT COALESCE(d.SCLK, c.SCLK) AS SCLK, COALESCE(d.sol, c.sol) AS sol,
  d.SOLAR_ZENITHAL_ANGLE, d.PRESSURE, d.LOCAL_RELATIVE_HUMIDITY, d.HUMIDITY_LOCAL_TEMP, d.SURFACE_TEMPERATURE,
  d.UPWARD_LW_IRRADIANCE, d.DOWNWARD_LW_IRRADIANCE, d.HORIZONTAL_WIND_SPEED, d.WIND_DIRECTION, d.LTST_datetime,
  c.ATS_LOCAL_TEMP1, c.ATS_LOCAL_TEMP2, c.ATS_LOCAL_TEMP3,
  c.RDS_TOP_1, c.RDS_TOP_2, c.RDS_TOP_3, c.RDS_TOP_4, c.RDS_TOP_5, c.RDS_TOP_6, c.RDS_TOP_7, c.RDS_TOP_8,
  c.RDS_LAT_1, c.RDS_LAT_2, c.RDS_LAT_3, c.RDS_LAT_4, c.RDS_LAT_5, c.RDS_LAT_6, c.RDS_LAT_7, c.RDS_LAT_8,
  c.LMST_ats_datetime, c.LTST_ats_datetime, c.LMST_rds, c.LTST_rds
FROM derived_env d FULL OUTER JOIN calibrated_env c
  ON d.SCLK IS NOT DISTINCT FROM c.SCLK AND d.sol IS NOT DISTINCT FROM c.sol

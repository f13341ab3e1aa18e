-- One row per non-null radiation channel reading.
SELECT CAST(sol AS INTEGER) AS sol, SCLK, channel,
       CASE WHEN channel LIKE 'RDS_TOP%' THEN 'sky' ELSE 'horizon' END AS orientation,
       CAST(irradiance AS DOUBLE) AS irradiance
FROM (SELECT sol, SCLK, RDS_TOP_1, RDS_TOP_2, RDS_TOP_3, RDS_TOP_4, RDS_TOP_5, RDS_TOP_6, RDS_TOP_7, RDS_TOP_8,
             RDS_LAT_1, RDS_LAT_2, RDS_LAT_3, RDS_LAT_4, RDS_LAT_5, RDS_LAT_6, RDS_LAT_7, RDS_LAT_8 FROM calibrated_env)
UNPIVOT (irradiance FOR channel IN (RDS_TOP_1, RDS_TOP_2, RDS_TOP_3, RDS_TOP_4, RDS_TOP_5, RDS_TOP_6, RDS_TOP_7,
  RDS_TOP_8, RDS_LAT_1, RDS_LAT_2, RDS_LAT_3, RDS_LAT_4, RDS_LAT_5, RDS_LAT_6, RDS_LAT_7, RDS_LAT_8))

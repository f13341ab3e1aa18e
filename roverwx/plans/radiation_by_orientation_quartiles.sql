-- Quartiles of sky and horizon irradiance above 0.1 over sols 194-372 (exact while the range has at most 250,000 rows).
WITH v AS (
  SELECT CASE WHEN channel LIKE 'RDS_TOP%' THEN 'sky' ELSE 'horizon' END AS orientation, CAST(r AS DOUBLE) AS x
  FROM (SELECT * FROM calibrated_env WHERE sol BETWEEN 194 AND 372)
  UNPIVOT (r FOR channel IN (RDS_TOP_1, RDS_TOP_2, RDS_TOP_3, RDS_TOP_4, RDS_TOP_5, RDS_TOP_6, RDS_TOP_7, RDS_TOP_8,
    RDS_LAT_1, RDS_LAT_2, RDS_LAT_3, RDS_LAT_4, RDS_LAT_5, RDS_LAT_6, RDS_LAT_7, RDS_LAT_8))
  WHERE r > CAST(0.1 AS FLOAT)
)
SELECT orientation, COUNT(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3
FROM v GROUP BY 1

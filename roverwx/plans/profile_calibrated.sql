-- Position, name, type and non-null count of every calibrated column (an empty string counts as present).
WITH c AS (SELECT COUNT(*) AS n_rows, COUNT(COLUMNS(*)) FROM calibrated_env),
t AS (
  SELECT * FROM (VALUES
    (1, 'SCLK', 'double'),
    (2, 'ATS_LOCAL_TEMP1', 'float'),
    (3, 'ATS_LOCAL_TEMP2', 'float'),
    (4, 'ATS_LOCAL_TEMP3', 'float'),
    (5, 'RDS_TOP_1', 'float'),
    (6, 'RDS_TOP_2', 'float'),
    (7, 'RDS_TOP_3', 'float'),
    (8, 'RDS_TOP_4', 'float'),
    (9, 'RDS_TOP_5', 'float'),
    (10, 'RDS_TOP_6', 'float'),
    (11, 'RDS_TOP_7', 'float'),
    (12, 'RDS_TOP_8', 'float'),
    (13, 'RDS_LAT_1', 'float'),
    (14, 'RDS_LAT_2', 'float'),
    (15, 'RDS_LAT_3', 'float'),
    (16, 'RDS_LAT_4', 'float'),
    (17, 'RDS_LAT_5', 'float'),
    (18, 'RDS_LAT_6', 'float'),
    (19, 'RDS_LAT_7', 'float'),
    (20, 'RDS_LAT_8', 'float'),
    (21, 'sol', 'smallint'),
    (22, 'LMST_ats_datetime', 'timestamp_ntz'),
    (23, 'LTST_ats_datetime', 'timestamp_ntz'),
    (24, 'LMST_rds', 'string'),
    (25, 'LTST_rds', 'string')
  ) v(position, column_name, data_type)
)
SELECT t.position, t.column_name, t.data_type, c.n_rows, u.n_non_null
FROM t JOIN (SELECT * FROM (SELECT * EXCLUDE (n_rows) FROM c) UNPIVOT (n_non_null FOR column_name IN (COLUMNS(*)))) u
  ON u.column_name = t.column_name
CROSS JOIN c

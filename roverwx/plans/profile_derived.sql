-- Position, name, type and non-null count of every derived column.
WITH c AS (SELECT COUNT(*) AS n_rows, COUNT(COLUMNS(*)) FROM derived_env),
t AS (
  SELECT * FROM (VALUES (1, 'SCLK', 'double'), (2, 'SOLAR_ZENITHAL_ANGLE', 'float'), (3, 'PRESSURE', 'float'),
    (4, 'LOCAL_RELATIVE_HUMIDITY', 'float'), (5, 'HUMIDITY_LOCAL_TEMP', 'float'), (6, 'SURFACE_TEMPERATURE', 'float'),
    (7, 'UPWARD_LW_IRRADIANCE', 'float'), (8, 'DOWNWARD_LW_IRRADIANCE', 'float'), (9, 'HORIZONTAL_WIND_SPEED', 'float'),
    (10, 'WIND_DIRECTION', 'float'), (11, 'sol', 'smallint'), (12, 'LTST_datetime', 'timestamp_ntz')) v(position, column_name, data_type)
)
SELECT t.position, t.column_name, t.data_type, c.n_rows, u.n_non_null
FROM t JOIN (SELECT * FROM (SELECT * EXCLUDE (n_rows) FROM c) UNPIVOT (n_non_null FOR column_name IN (COLUMNS(*)))) u
  ON u.column_name = t.column_name
CROSS JOIN c

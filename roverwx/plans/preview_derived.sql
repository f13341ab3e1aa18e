-- The first 100 derived rows by sol, clock (missing last), then the other columns (missing first).
SELECT * FROM derived_env
ORDER BY sol, SCLK ASC NULLS LAST, SOLAR_ZENITHAL_ANGLE ASC NULLS FIRST, PRESSURE ASC NULLS FIRST,
  LOCAL_RELATIVE_HUMIDITY ASC NULLS FIRST, HUMIDITY_LOCAL_TEMP ASC NULLS FIRST, SURFACE_TEMPERATURE ASC NULLS FIRST,
  UPWARD_LW_IRRADIANCE ASC NULLS FIRST, DOWNWARD_LW_IRRADIANCE ASC NULLS FIRST, HORIZONTAL_WIND_SPEED ASC NULLS FIRST,
  WIND_DIRECTION ASC NULLS FIRST, LTST_datetime ASC NULLS FIRST
LIMIT 100

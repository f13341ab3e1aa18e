-- Each sol's strongest wind reading: top speed, then earliest clock (missing last), then smallest direction.
WITH w AS (
  SELECT CAST(sol AS INTEGER) AS sol, CAST(SCLK AS DOUBLE) AS SCLK,
         CAST(HORIZONTAL_WIND_SPEED AS DOUBLE) AS speed, CAST(WIND_DIRECTION AS DOUBLE) AS direction
  FROM derived_env
  WHERE HORIZONTAL_WIND_SPEED IS NOT NULL AND WIND_DIRECTION IS NOT NULL
    AND NOT isnan(HORIZONTAL_WIND_SPEED) AND NOT isnan(WIND_DIRECTION)
), r AS (
  SELECT *, COUNT(*) OVER (PARTITION BY sol) AS n_readings,
         ROW_NUMBER() OVER (PARTITION BY sol ORDER BY speed DESC, SCLK ASC NULLS LAST, direction ASC) AS rn
  FROM w
)
SELECT sol, n_readings, speed AS max_speed, direction,
       CAST(((floor((direction + 11.25) / 22.5) % 16) + 16) % 16 AS INTEGER) AS sector, SCLK
FROM r WHERE rn = 1

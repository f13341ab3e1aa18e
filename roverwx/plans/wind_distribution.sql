-- Percent of wind readings per direction sector (16) and speed class (6); all 96 cells.
WITH w AS (
  SELECT CAST(HORIZONTAL_WIND_SPEED AS DOUBLE) AS s, CAST(WIND_DIRECTION AS DOUBLE) AS d FROM derived_env
  WHERE HORIZONTAL_WIND_SPEED IS NOT NULL AND WIND_DIRECTION IS NOT NULL
), r AS (SELECT MIN(s) AS mn, MAX(s) AS mx, COUNT(*) AS total FROM w),
c AS (
  SELECT CAST(((floor((d + 11.25) / 22.5) % 16) + 16) % 16 AS INTEGER) AS sector,
         CAST((s >= mn + 1 * (mx - mn) / 5)::INT + (s >= mn + 2 * (mx - mn) / 5)::INT + (s >= mn + 3 * (mx - mn) / 5)::INT
            + (s >= mn + 4 * (mx - mn) / 5)::INT + (s >= mn + 5 * (mx - mn) / 5)::INT AS INTEGER) AS speed_class
  FROM w, r
)
SELECT CAST(sec.sector AS INTEGER) AS sector, CAST(cl.k AS INTEGER) AS speed_class,
  r.mn + cl.k * (r.mx - r.mn) / 5 AS speed_lo,
  CASE WHEN cl.k < 5 THEN r.mn + (cl.k + 1) * (r.mx - r.mn) / 5 END AS speed_hi,
  (SELECT COUNT(*) FROM c WHERE c.sector = sec.sector AND c.speed_class = cl.k) AS n,
  100.0 * (SELECT COUNT(*) FROM c WHERE c.sector = sec.sector AND c.speed_class = cl.k) / r.total AS pct
FROM r CROSS JOIN range(16) sec(sector) CROSS JOIN range(6) cl(k)

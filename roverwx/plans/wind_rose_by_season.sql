-- Wind rose per season (closed intervals), each season normalised to 100.
WITH w AS (
  SELECT c.season, CAST(d.HORIZONTAL_WIND_SPEED AS DOUBLE) AS s, CAST(d.WIND_DIRECTION AS DOUBLE) AS dir
  FROM derived_env d JOIN season_calendar c ON d.sol BETWEEN c.sol_start AND c.sol_end
  WHERE d.HORIZONTAL_WIND_SPEED IS NOT NULL AND d.WIND_DIRECTION IS NOT NULL
), r AS (SELECT season, MIN(s) AS mn, MAX(s) AS mx, COUNT(*) AS total FROM w GROUP BY 1),
c AS (
  SELECT w.season, CAST(((floor((dir + 11.25) / 22.5) % 16) + 16) % 16 AS INTEGER) AS sector,
         CAST((s >= mn + 1 * (mx - mn) / 5)::INT + (s >= mn + 2 * (mx - mn) / 5)::INT + (s >= mn + 3 * (mx - mn) / 5)::INT
            + (s >= mn + 4 * (mx - mn) / 5)::INT + (s >= mn + 5 * (mx - mn) / 5)::INT AS INTEGER) AS speed_class
  FROM w JOIN r USING (season)
), cnt AS (SELECT season, sector, speed_class, COUNT(*) AS n FROM c GROUP BY ALL)
SELECT r.season, CAST(sec.sector AS INTEGER) AS sector, CAST(cl.k AS INTEGER) AS speed_class,
  r.mn + cl.k * (r.mx - r.mn) / 5 AS speed_lo,
  CASE WHEN cl.k < 5 THEN r.mn + (cl.k + 1) * (r.mx - r.mn) / 5 END AS speed_hi,
  COALESCE(cnt.n, 0) AS n, 100.0 * COALESCE(cnt.n, 0) / r.total AS pct
FROM r CROSS JOIN range(16) sec(sector) CROSS JOIN range(6) cl(k)
LEFT JOIN cnt ON cnt.season = r.season AND cnt.sector = sec.sector AND cnt.speed_class = cl.k

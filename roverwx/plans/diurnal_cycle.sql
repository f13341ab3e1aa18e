-- Mean pressure (below 2000), surface temperature and wind speed per season and solar hour.
SELECT c.season, CAST(hour(d.LTST_datetime) AS INTEGER) AS hour, COUNT(*) AS n_rows,
       AVG(CASE WHEN d.PRESSURE < 2000 THEN CAST(d.PRESSURE AS DOUBLE) END) AS mean_pressure,
       AVG(CAST(d.SURFACE_TEMPERATURE AS DOUBLE)) AS mean_surface_temp,
       AVG(CAST(d.HORIZONTAL_WIND_SPEED AS DOUBLE)) AS mean_wind
FROM derived_env d JOIN season_calendar c ON d.sol BETWEEN c.sol_start AND c.sol_end
WHERE d.LTST_datetime IS NOT NULL
GROUP BY 1, 2

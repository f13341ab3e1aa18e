-- Mean cube of wind speed per season and solar hour.
SELECT c.season, CAST(hour(d.LTST_datetime) AS INTEGER) AS hour, COUNT(*) AS n_rows, COUNT(w) AS n, AVG(w * w * w) AS mean_speed_cubed
FROM (SELECT sol, LTST_datetime, CASE WHEN NOT isnan(HORIZONTAL_WIND_SPEED) THEN CAST(HORIZONTAL_WIND_SPEED AS DOUBLE) END AS w FROM derived_env) d
JOIN season_calendar c ON d.sol BETWEEN c.sol_start AND c.sol_end
WHERE d.LTST_datetime IS NOT NULL
GROUP BY 1, 2

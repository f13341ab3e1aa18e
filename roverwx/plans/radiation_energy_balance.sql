-- Per sol mean net longwave and mean sky irradiance over clock-matched reading pairs.
SELECT CAST(d.sol AS INTEGER) AS sol, COUNT(*) AS n_pairs,
       AVG(CASE WHEN d.UPWARD_LW_IRRADIANCE IS NOT NULL AND d.DOWNWARD_LW_IRRADIANCE IS NOT NULL
                THEN CAST(d.DOWNWARD_LW_IRRADIANCE AS DOUBLE) - CAST(d.UPWARD_LW_IRRADIANCE AS DOUBLE) END) AS mean_net_lw,
       AVG(CAST(c.RDS_TOP_1 AS DOUBLE)) AS mean_sky
FROM derived_env d JOIN calibrated_env c ON d.sol = c.sol AND d.SCLK = c.SCLK
GROUP BY 1

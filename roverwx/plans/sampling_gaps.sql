-- Gaps of more than 60 seconds between consecutive distinct ticks of each sol.
WITH ticks AS (SELECT DISTINCT CAST(sol AS INTEGER) AS sol, SCLK FROM derived_env WHERE SCLK IS NOT NULL),
pairs AS (SELECT sol, LAG(SCLK) OVER (PARTITION BY sol ORDER BY SCLK) AS gap_start, SCLK AS gap_end FROM ticks)
SELECT sol, gap_start, gap_end, gap_end - gap_start AS gap_seconds
FROM pairs WHERE gap_start IS NOT NULL AND gap_end - gap_start > 60

-- Per anchor file: rows, and how many LTST and LMST texts are valid times of day.
WITH u AS (SELECT path, LTST, LMST FROM der_ancillary UNION ALL SELECT path, LTST, LMST FROM cal_ats),
t AS (
  SELECT path,
    string_split(LTST, ' ')[2] AS lt,
    CASE WHEN strpos(LMST, 'M') > 0 THEN substr(LMST, strpos(LMST, 'M') + 1) END AS lm
  FROM u
)
SELECT path, COUNT(*) AS n_rows,
  COUNT(*) FILTER (WHERE regexp_matches(lt, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')) AS n_ltst_ok,
  COUNT(*) FILTER (WHERE regexp_matches(lm, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,6}$')) AS n_lmst_ok
FROM t GROUP BY 1

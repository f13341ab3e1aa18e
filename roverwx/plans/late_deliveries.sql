-- Product files delivered more than 30 days after the first file of their folder.
WITH m AS (
  SELECT path, dir,
    CAST(regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 1) AS INTEGER) AS sol,
    regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 3) AS sensor,
    CAST(regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 4) AS INTEGER) AS version,
    CAST(modified_at AS TIMESTAMP) AS modified_at
  FROM product_files WHERE regexp_matches(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$')
), f AS (SELECT dir, MIN(modified_at) AS first_delivery FROM m GROUP BY 1)
SELECT path, sol, sensor, version, modified_at,
       (epoch_us(modified_at) - epoch_us(first_delivery)) / 86400000000.0 AS days_late
FROM m JOIN f USING (dir)
WHERE (epoch_us(modified_at) - epoch_us(first_delivery)) / 86400000000.0 > 30

-- Product CSV manifest with sol, level, sensor and version parsed from the file name.
SELECT path, dir,
  CAST(regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 1) AS INTEGER) AS sol,
  regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 2) AS level,
  regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 3) AS sensor,
  CAST(regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 4) AS INTEGER) AS version,
  bytes, CAST(modified_at AS TIMESTAMP) AS modified_at
FROM product_files
WHERE regexp_matches(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$')

-- Folders with several versions of one sol, level and sensor, and the version in use (greatest name).
WITH m AS (
  SELECT path, dir, file_name, bytes,
    CAST(regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 1) AS INTEGER) AS sol,
    regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 2) AS level,
    regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 3) AS sensor,
    CAST(regexp_extract(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$', 4) AS INTEGER) AS version
  FROM product_files WHERE regexp_matches(file_name, '^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$')
)
SELECT dir, sol, level, sensor, COUNT(*) AS n_files,
  array_to_string(list_sort(list(version)), ',') AS versions,
  arg_max(path, file_name) AS chosen_path, arg_max(bytes, file_name) AS chosen_bytes,
  arg_max(bytes, file_name) = 0 AS chosen_empty
FROM m GROUP BY 1, 2, 3, 4 HAVING COUNT(*) > 1

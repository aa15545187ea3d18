-- missing_months: reference statement over the landed tables, one view per table name.
WITH files AS (
  SELECT kind, regexp_extract(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$', 2) AS month, file_name,
         regexp_extract(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$', 3) = '_filled' AS filled
  FROM landed_files
  WHERE regexp_matches(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$') AND regexp_extract(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$', 1) = kind
), sel AS (
  SELECT *, row_number() OVER (PARTITION BY kind, month ORDER BY filled DESC, file_name) = 1 AS chosen FROM files
), expected AS (
  SELECT k.kind, strftime(d, '%Y%m') AS month
  FROM (VALUES ('listing'), ('sold')) k(kind),
       generate_series(DATE '2024-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) g(d)
)
SELECT e.kind, e.month FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.kind = e.kind AND f.month = e.month)

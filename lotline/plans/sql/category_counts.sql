-- category_counts: reference statement over the landed tables, one view per table name.
WITH files AS (
  SELECT kind, regexp_extract(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$', 2) AS month, file_name,
         regexp_extract(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$', 3) = '_filled' AS filled
  FROM landed_files
  WHERE regexp_matches(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$') AND regexp_extract(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$', 1) = kind
), sel AS (
  SELECT *, row_number() OVER (PARTITION BY kind, month ORDER BY filled DESC, file_name) = 1 AS chosen FROM files
), allrows AS (
  SELECT 'listing' AS kind, s.month, r.PropertyType FROM listing_rows r JOIN sel s ON s.file_name = r.source_file AND s.chosen AND s.kind = 'listing'
  UNION ALL SELECT 'sold' AS kind, s.month, r.PropertyType FROM sold_rows r JOIN sel s ON s.file_name = r.source_file AND s.chosen AND s.kind = 'sold'
), c AS (SELECT kind, CASE WHEN PropertyType IS NULL THEN '[missing]' WHEN regexp_replace(PropertyType, '^\s+|\s+$', '', 'g') = '' THEN '[blank]' ELSE regexp_replace(PropertyType, '^\s+|\s+$', '', 'g') END AS label, CAST(count(*) AS BIGINT) AS rows FROM allrows GROUP BY ALL)
SELECT kind, label, rows, (round_even((100.0 * rows / sum(rows) OVER (PARTITION BY kind)) * 1e2, 0) / 1e2) AS percent FROM c

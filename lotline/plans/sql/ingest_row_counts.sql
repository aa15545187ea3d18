-- ingest_row_counts: reference statement over the landed tables, one view per table name.
WITH files AS (
  SELECT kind, regexp_extract(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$', 2) AS month, file_name,
         regexp_extract(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$', 3) = '_filled' AS filled
  FROM landed_files
  WHERE regexp_matches(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$') AND regexp_extract(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$', 1) = kind
), sel AS (
  SELECT *, row_number() OVER (PARTITION BY kind, month ORDER BY filled DESC, file_name) = 1 AS chosen FROM files
), raw AS (
  SELECT 'listing' AS kind, source_file, PropertyType FROM listing_rows
  UNION ALL SELECT 'sold', source_file, PropertyType FROM sold_rows
), per AS (
  SELECT s.kind, s.file_name AS file, s.month, s.filled,
         CAST(count(r.source_file) AS BIGINT) AS total_rows,
         CAST(count_if(r.source_file IS NOT NULL AND coalesce(regexp_replace(r.PropertyType, '^\s+|\s+$', '', 'g') = 'Residential', false)) AS BIGINT) AS residential_rows
  FROM sel s LEFT JOIN raw r ON r.source_file = s.file_name AND r.kind = s.kind
  WHERE s.chosen GROUP BY ALL
)
SELECT kind, file, month, filled, total_rows, residential_rows, total_rows - residential_rows AS other_rows FROM per
UNION ALL
SELECT kind, 'TOTAL', NULL, NULL, CAST(sum(total_rows) AS BIGINT), CAST(sum(residential_rows) AS BIGINT),
       CAST(sum(total_rows - residential_rows) AS BIGINT) FROM per GROUP BY kind

-- coerce_types: reference statement over the landed tables, one view per table name.
WITH files AS (
  SELECT kind, regexp_extract(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$', 2) AS month, file_name,
         regexp_extract(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$', 3) = '_filled' AS filled
  FROM landed_files
  WHERE regexp_matches(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$') AND regexp_extract(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$', 1) = kind
), sel AS (
  SELECT *, row_number() OVER (PARTITION BY kind, month ORDER BY filled DESC, file_name) = 1 AS chosen FROM files
), res AS (
  SELECT 'listing' AS kind, s.month, r.source_file, r.line_no, r.ListingKey, r.PropertyType, r.ListPrice,
         r.OriginalListPrice, r.ClosePrice, r.LivingArea, r.LotSizeAcres, r.BedroomsTotal, r.BathroomsTotalInteger,
         r.DaysOnMarket, r.YearBuilt, r.ListingContractDate, r.PurchaseContractDate, r.CloseDate, r.Latitude,
         r.Longitude, r.CountyOrParish
  FROM listing_rows r JOIN sel s ON s.file_name = r.source_file AND s.chosen AND s.kind = 'listing'
  WHERE coalesce(regexp_replace(PropertyType, '^\s+|\s+$', '', 'g') = 'Residential', false)
  UNION ALL
  SELECT 'sold' AS kind, s.month, r.source_file, r.line_no, r.ListingKey, r.PropertyType, r.ListPrice,
         r.OriginalListPrice, r.ClosePrice, r.LivingArea, r.LotSizeAcres, r.BedroomsTotal, r.BathroomsTotalInteger,
         r.DaysOnMarket, r.YearBuilt, r.ListingContractDate, r.PurchaseContractDate, r.CloseDate, r.Latitude,
         r.Longitude, r.CountyOrParish
  FROM sold_rows r JOIN sel s ON s.file_name = r.source_file AND s.chosen AND s.kind = 'sold'
  WHERE coalesce(regexp_replace(PropertyType, '^\s+|\s+$', '', 'g') = 'Residential', false)
), comb AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY kind ORDER BY month, line_no) AS BIGINT) AS src_pos FROM res
)
SELECT kind, src_pos, (CASE WHEN regexp_matches(regexp_replace(CloseDate, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$') THEN CAST(try_strptime(substr(regexp_replace(CloseDate, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS CloseDate, (CASE WHEN regexp_matches(regexp_replace(ListingContractDate, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$') THEN CAST(try_strptime(substr(regexp_replace(ListingContractDate, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS ListingContractDate,
       (CASE WHEN regexp_matches(regexp_replace(ClosePrice, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(ClosePrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS ClosePrice, (CASE WHEN regexp_matches(regexp_replace(ListPrice, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(ListPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS ListPrice, (CASE WHEN regexp_matches(regexp_replace(LivingArea, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(LivingArea, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS LivingArea,
       (CASE WHEN regexp_matches(regexp_replace(Latitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(Latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS Latitude, (CASE WHEN regexp_matches(regexp_replace(Longitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(Longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS Longitude FROM comb

-- null_invalid_values: reference statement over the landed tables, one view per table name.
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
), t AS (
  SELECT kind, src_pos, (CASE WHEN regexp_matches(regexp_replace(ClosePrice, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(ClosePrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS cp, (CASE WHEN regexp_matches(regexp_replace(LivingArea, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(LivingArea, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS la, (CASE WHEN regexp_matches(regexp_replace(DaysOnMarket, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(DaysOnMarket, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS dom,
         (CASE WHEN regexp_matches(regexp_replace(BedroomsTotal, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(BedroomsTotal, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS bed, (CASE WHEN regexp_matches(regexp_replace(BathroomsTotalInteger, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(BathroomsTotalInteger, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS bath FROM comb
)
SELECT kind, src_pos, coalesce(cp <= 0, false) AS close_price_nonpositive_flag,
       coalesce(la <= 0, false) AS living_area_nonpositive_flag, coalesce(dom < 0, false) AS days_on_market_negative_flag,
       coalesce(bed < 0, false) AS bedrooms_negative_flag, coalesce(bath < 0, false) AS bathrooms_negative_flag,
       CASE WHEN coalesce(cp <= 0, false) THEN NULL ELSE cp END AS ClosePrice,
       CASE WHEN coalesce(la <= 0, false) THEN NULL ELSE la END AS LivingArea,
       CASE WHEN coalesce(dom < 0, false) THEN NULL ELSE dom END AS DaysOnMarket FROM t

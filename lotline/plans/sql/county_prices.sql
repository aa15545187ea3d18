-- county_prices: reference statement over the landed tables, one view per table name.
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
  SELECT regexp_replace(CountyOrParish, '^\s+|\s+$', '', 'g') AS county, (CASE WHEN regexp_matches(regexp_replace(ClosePrice, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(ClosePrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS price FROM comb WHERE kind = 'sold'
), g AS (
  SELECT county, CAST(count(*) AS BIGINT) AS sales, quantile_cont(price, 0.5) AS med, avg(price) AS mean,
         min(price) AS mn, max(price) AS mx
  FROM t WHERE price > 0 AND county IS NOT NULL AND county <> '' GROUP BY county HAVING count(*) >= 30
)
SELECT county, sales, (round_even((med) * 1e2, 0) / 1e2) AS median_price, (round_even((mean) * 1e2, 0) / 1e2) AS mean_price, (round_even((mn) * 1e2, 0) / 1e2) AS min_price,
       (round_even((mx) * 1e2, 0) / 1e2) AS max_price, CAST(rank() OVER (ORDER BY med DESC) AS INTEGER) AS rank FROM g

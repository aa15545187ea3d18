-- numeric_summary: reference statement over the landed tables, one view per table name.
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
), long AS (
  SELECT kind, 'ClosePrice' AS field, 0 AS o, (CASE WHEN regexp_matches(regexp_replace(ClosePrice, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(ClosePrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS v FROM comb
  UNION ALL SELECT kind, 'ListPrice' AS field, 1 AS o, (CASE WHEN regexp_matches(regexp_replace(ListPrice, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(ListPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS v FROM comb
  UNION ALL SELECT kind, 'OriginalListPrice' AS field, 2 AS o, (CASE WHEN regexp_matches(regexp_replace(OriginalListPrice, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(OriginalListPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS v FROM comb
  UNION ALL SELECT kind, 'LivingArea' AS field, 3 AS o, (CASE WHEN regexp_matches(regexp_replace(LivingArea, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(LivingArea, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS v FROM comb
  UNION ALL SELECT kind, 'LotSizeAcres' AS field, 4 AS o, (CASE WHEN regexp_matches(regexp_replace(LotSizeAcres, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(LotSizeAcres, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS v FROM comb
  UNION ALL SELECT kind, 'BedroomsTotal' AS field, 5 AS o, (CASE WHEN regexp_matches(regexp_replace(BedroomsTotal, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(BedroomsTotal, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS v FROM comb
  UNION ALL SELECT kind, 'BathroomsTotalInteger' AS field, 6 AS o, (CASE WHEN regexp_matches(regexp_replace(BathroomsTotalInteger, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(BathroomsTotalInteger, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS v FROM comb
  UNION ALL SELECT kind, 'DaysOnMarket' AS field, 7 AS o, (CASE WHEN regexp_matches(regexp_replace(DaysOnMarket, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(DaysOnMarket, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS v FROM comb
  UNION ALL SELECT kind, 'YearBuilt' AS field, 8 AS o, (CASE WHEN regexp_matches(regexp_replace(YearBuilt, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(YearBuilt, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS v FROM comb
), g AS (
  SELECT kind, field, CAST(count(v) AS BIGINT) AS numeric_count, CAST(count(*) - count(v) AS BIGINT) AS missing_count,
         min(v) AS mn, quantile_cont(v, 0.01) AS p01, quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.25) AS p25,
         quantile_cont(v, 0.5) AS median, avg(v) AS mean, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.95) AS p95,
         quantile_cont(v, 0.99) AS p99, max(v) AS mx
  FROM long GROUP BY kind, field
)
SELECT kind, field, numeric_count, missing_count, (round_even((mn) * 1e3, 0) / 1e3) AS min, (round_even((p01) * 1e3, 0) / 1e3) AS p01, (round_even((p05) * 1e3, 0) / 1e3) AS p05,
       (round_even((p25) * 1e3, 0) / 1e3) AS p25, (round_even((median) * 1e3, 0) / 1e3) AS median, (round_even((mean) * 1e3, 0) / 1e3) AS mean, (round_even((p75) * 1e3, 0) / 1e3) AS p75,
       (round_even((p95) * 1e3, 0) / 1e3) AS p95, (round_even((p99) * 1e3, 0) / 1e3) AS p99, (round_even((mx) * 1e3, 0) / 1e3) AS max FROM g

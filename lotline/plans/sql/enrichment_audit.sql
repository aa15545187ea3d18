-- enrichment_audit: reference statement over the landed tables, one view per table name.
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
), weekly AS (
  SELECT (CASE WHEN regexp_matches(regexp_replace(observation_date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$') THEN CAST(try_strptime(substr(regexp_replace(observation_date, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS observation_date, (CASE WHEN regexp_matches(regexp_replace(MORTGAGE30US, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(MORTGAGE30US, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS rate FROM rate_weeks
), monthly AS (
  SELECT strftime(observation_date, '%Y-%m') AS year_month, (round_even((avg(rate)) * 1e3, 0) / 1e3) AS rate_30yr_fixed,
         CAST(count(*) AS BIGINT) AS observations, min(observation_date) AS first_date, max(observation_date) AS last_date
  FROM weekly WHERE observation_date IS NOT NULL AND rate IS NOT NULL GROUP BY 1
), ev AS (
  SELECT *, CASE WHEN kind = 'sold' THEN (CASE WHEN regexp_matches(regexp_replace(CloseDate, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$') THEN CAST(try_strptime(substr(regexp_replace(CloseDate, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) ELSE (CASE WHEN regexp_matches(regexp_replace(ListingContractDate, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$') THEN CAST(try_strptime(substr(regexp_replace(ListingContractDate, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) END AS event_date FROM comb
), enriched AS (
  SELECT ev.*, strftime(event_date, '%Y-%m') AS year_month, m.rate_30yr_fixed
  FROM ev LEFT JOIN monthly m ON m.year_month = strftime(event_date, '%Y-%m')
)
SELECT kind, CAST(count(*) AS BIGINT) AS rows, CAST(count(event_date) AS BIGINT) AS valid_dates,
       CAST(count(*) - count(event_date) AS BIGINT) AS missing_dates, CAST(count(rate_30yr_fixed) AS BIGINT) AS matched,
       CAST(count(*) - count(rate_30yr_fixed) AS BIGINT) AS unmatched,
       coalesce((round_even((100.0 * count(rate_30yr_fixed) / nullif(count(*), 0)) * 1e4, 0) / 1e4), 0.0) AS match_percent,
       strftime(min(event_date), '%Y-%m') AS first_month, strftime(max(event_date), '%Y-%m') AS last_month,
       CASE WHEN count(*) = count(rate_30yr_fixed) THEN 'PASS' ELSE 'REVIEW' END AS status
FROM enriched GROUP BY kind

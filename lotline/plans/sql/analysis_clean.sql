-- analysis_clean: Flagged rows not excluded from analysis.
WITH files AS (
  SELECT kind, regexp_extract(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$', 2) AS month, file_name,
         regexp_extract(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$', 3) = '_filled' AS filled
  FROM landed_files
  WHERE regexp_matches(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$')
    AND regexp_extract(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$', 1) = kind
), sel AS (
  SELECT *, row_number() OVER (PARTITION BY kind, month ORDER BY filled DESC, file_name) = 1 AS chosen FROM files
), res AS (
  SELECT 'listing' AS kind, s.month, r.line_no, r.ListingKey, r.CountyOrParish, r.MLSAreaMajor, r.PropertyType, r.PropertySubType, r.ListOfficeName, r.BuyerOfficeName, r.StateOrProvince, r.Latitude, r.Longitude, r.ClosePrice, r.ListPrice, r.OriginalListPrice, r.LivingArea, r.DaysOnMarket, r.CloseDate, r.PurchaseContractDate, r.ListingContractDate, r.ContractStatusChangeDate
  FROM listing_rows r JOIN sel s ON s.file_name = r.source_file AND s.chosen AND s.kind = 'listing'
  WHERE coalesce(regexp_replace(PropertyType, '^\s+|\s+$', '', 'g') = 'Residential', false)
  UNION ALL
  SELECT 'sold' AS kind, s.month, r.line_no, r.ListingKey, r.CountyOrParish, r.MLSAreaMajor, r.PropertyType, r.PropertySubType, r.ListOfficeName, r.BuyerOfficeName, r.StateOrProvince, r.Latitude, r.Longitude, r.ClosePrice, r.ListPrice, r.OriginalListPrice, r.LivingArea, r.DaysOnMarket, r.CloseDate, r.PurchaseContractDate, r.ListingContractDate, r.ContractStatusChangeDate
  FROM sold_rows r JOIN sel s ON s.file_name = r.source_file AND s.chosen AND s.kind = 'sold'
  WHERE coalesce(regexp_replace(PropertyType, '^\s+|\s+$', '', 'g') = 'Residential', false)
), typed AS (
  SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY month, line_no) AS BIGINT) AS src_pos,
         ListingKey, CountyOrParish, MLSAreaMajor, PropertyType, PropertySubType, ListOfficeName,
         BuyerOfficeName, StateOrProvince, (CASE WHEN regexp_matches(regexp_replace(Latitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(Latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS lat, (CASE WHEN regexp_matches(regexp_replace(Longitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(Longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS lon,
         (CASE WHEN regexp_matches(regexp_replace(ClosePrice, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(ClosePrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS cp0, (CASE WHEN regexp_matches(regexp_replace(ListPrice, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(ListPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS lp, (CASE WHEN regexp_matches(regexp_replace(OriginalListPrice, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(OriginalListPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS olp,
         (CASE WHEN regexp_matches(regexp_replace(LivingArea, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(LivingArea, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS la0, (CASE WHEN regexp_matches(regexp_replace(DaysOnMarket, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(DaysOnMarket, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS dom0,
         (CASE WHEN regexp_matches(regexp_replace(CloseDate, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$') THEN CAST(try_strptime(substr(regexp_replace(CloseDate, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS cd, (CASE WHEN regexp_matches(regexp_replace(PurchaseContractDate, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$') THEN CAST(try_strptime(substr(regexp_replace(PurchaseContractDate, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS pc, (CASE WHEN regexp_matches(regexp_replace(ListingContractDate, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$') THEN CAST(try_strptime(substr(regexp_replace(ListingContractDate, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS lc,
         (CASE WHEN regexp_matches(regexp_replace(ContractStatusChangeDate, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$') THEN CAST(try_strptime(substr(regexp_replace(ContractStatusChangeDate, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS csc
  FROM res
), pts AS (
  -- Impossible values become null before any metric is derived.
  SELECT *, CASE WHEN cp0 <= 0 THEN NULL ELSE cp0 END AS cp, CASE WHEN la0 <= 0 THEN NULL ELSE la0 END AS la,
         CASE WHEN dom0 < 0 THEN NULL ELSE dom0 END AS dom FROM typed
), parts AS (
  SELECT unnest(CAST(coordinates AS DOUBLE[][][][])) AS part
  FROM region_boundary WHERE feature_no = 0 AND geometry_type = 'MultiPolygon'
  UNION ALL
  SELECT CAST(coordinates AS DOUBLE[][][]) FROM region_boundary WHERE feature_no = 0 AND geometry_type = 'Polygon'
), rings AS (
  SELECT unnest(part) AS ring FROM parts
), idx AS (
  SELECT ring, unnest(generate_series(1, len(ring))) AS i FROM rings
), edges AS (
  SELECT ring[i][1] AS x1, ring[i][2] AS y1, ring[(i % len(ring)) + 1][1] AS x2, ring[(i % len(ring)) + 1][2] AS y2
  FROM idx
), crossings AS (
  SELECT p.kind, p.src_pos, count(*) AS n
  FROM pts p JOIN edges e ON (e.y1 > p.lat) <> (e.y2 > p.lat)
  WHERE isfinite(p.lat) AND isfinite(p.lon)
    AND p.lon < e.x1 + (p.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
  GROUP BY p.kind, p.src_pos
), cleaned AS (
  SELECT p.* FROM pts p LEFT JOIN crossings c ON c.kind = p.kind AND c.src_pos = p.src_pos
  WHERE coalesce(c.n % 2 = 1, false)
     OR ((p.lat IS NULL OR p.lon IS NULL)
         AND coalesce(upper(regexp_replace(p.StateOrProvince, '^\s+|\s+$', '', 'g')), '') = 'CA')
), featured AS (
  SELECT *, CASE WHEN cp > 0 AND olp > 0 THEN cp / olp END AS ratio, CASE WHEN cp > 0 AND la > 0 THEN cp / la END AS ppsf,
         CAST(pc - lc AS BIGINT) AS l2c, CAST(cd - pc AS BIGINT) AS c2c,
         CASE WHEN kind = 'listing' AND lp > 0 AND olp > 0 THEN lp / olp END AS l2o
  FROM cleaned
), metrics AS (
  SELECT kind, src_pos, m.ord, m.metric, m.v, m.rule, m.role FROM featured,
  LATERAL (SELECT * FROM (VALUES
      ('sold', 1, 'ClosePrice', cp, 'positive', 'core'), ('sold', 2, 'LivingArea', la, 'positive', 'core'),
      ('sold', 3, 'DaysOnMarket', dom, 'nonnegative', 'core'), ('sold', 4, 'PricePerSqFt', ppsf, 'positive', 'review'),
      ('sold', 5, 'CloseToOriginalListRatio', ratio, 'positive', 'review'),
      ('listing', 1, 'ListPrice', lp, 'positive', 'core'), ('listing', 2, 'LivingArea', la, 'positive', 'core'),
      ('listing', 3, 'DaysOnMarket', dom, 'nonnegative', 'core'),
      ('listing', 4, 'OriginalListPrice', olp, 'positive', 'review')) t(k, ord, metric, v, rule, role)
    WHERE t.k = featured.kind) m
), valued AS (
  SELECT *, v IS NOT NULL AND NOT (CASE WHEN rule = 'positive' THEN v > 0 ELSE v >= 0 END) AS invalid,
         coalesce(CASE WHEN rule = 'positive' THEN v > 0 ELSE v >= 0 END, false) AS valid FROM metrics
), fences AS (
  SELECT kind, metric, CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid,
         CAST(count(*) FILTER (WHERE invalid) AS BIGINT) AS invalid,
         quantile_cont(v, 0.25) FILTER (WHERE valid) AS q1, quantile_cont(v, 0.5) FILTER (WHERE valid) AS median,
         quantile_cont(v, 0.75) FILTER (WHERE valid) AS q3
  FROM valued GROUP BY kind, metric
), flags AS (
  SELECT v.kind, v.src_pos, v.ord, v.metric, v.rule, v.role, v.invalid,
         v.valid AND (v.v < f.q1 - 1.5 * (f.q3 - f.q1) OR v.v > f.q3 + 1.5 * (f.q3 - f.q1)) AS out15,
         v.valid AND (v.v < f.q1 - 3.0 * (f.q3 - f.q1) OR v.v > f.q3 + 3.0 * (f.q3 - f.q1)) AS out30
  FROM valued v JOIN fences f ON f.kind = v.kind AND f.metric = v.metric
), verdict AS (
  SELECT x.kind, x.src_pos,
         bool_or(invalid) OR coalesce(any_value(r.l2o < 0.10 OR r.l2o > 10.0), false) AS business,
         coalesce(any_value(r.l2c < 0), false) OR coalesce(any_value(r.c2c < 0), false) AS dateseq,
         bool_or(out15 AND role = 'core') AS core, bool_or(out15 AND role = 'review') AS review,
         bool_or(out30 AND role = 'review') AS xreview, bool_or(out30) AS anyx,
         CAST(sum(CAST(out15 AS INTEGER)) AS BIGINT) AS n15
  FROM flags x JOIN featured r ON r.kind = x.kind AND r.src_pos = x.src_pos
  GROUP BY x.kind, x.src_pos
), eligible AS (
  SELECT r.* FROM featured r JOIN verdict v ON v.kind = r.kind AND v.src_pos = r.src_pos
  WHERE NOT v.business AND NOT v.dateseq AND NOT v.anyx
), keyed AS (
  SELECT *, nullif(regexp_replace(ListingKey, '^\s+|\s+$', '', 'g'), '') AS k,
         CASE WHEN kind = 'sold' THEN cd ELSE lc END AS ev FROM eligible
), latest AS (
  SELECT * FROM keyed WHERE k IS NULL
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, k ORDER BY coalesce(csc, ev) DESC NULLS LAST,
                                 ev DESC NULLS LAST, src_pos DESC) AS rn
    FROM keyed WHERE k IS NOT NULL) WHERE rn = 1
), weekly AS (
  SELECT (CASE WHEN regexp_matches(regexp_replace(observation_date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$') THEN CAST(try_strptime(substr(regexp_replace(observation_date, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END) AS d, (CASE WHEN regexp_matches(regexp_replace(MORTGAGE30US, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(MORTGAGE30US, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS rate FROM rate_weeks
), monthly AS (
  SELECT strftime(d, '%Y-%m') AS ym, round_even(avg(rate) * 1e3, 0) / 1e3 AS rate
  FROM weekly WHERE d IS NOT NULL AND rate IS NOT NULL GROUP BY 1
), activity AS (
  SELECT CAST(date_trunc('month', l.ev) AS DATE) AS AnalysisMonth,
         CASE WHEN l.kind = 'sold' THEN 'Closed Sale' ELSE 'New Listing' END AS ActivityType,
         CAST(l.kind = 'listing' AS BIGINT) AS NewListings, CAST(l.kind = 'sold' AS BIGINT) AS ClosedSales,
         l.cp AS ClosePrice, CASE WHEN l.kind = 'sold' THEN l.dom END AS SoldDaysOnMarket, l.ratio, m.rate
  FROM latest l LEFT JOIN monthly m ON m.ym = strftime(l.ev, '%Y-%m')
)
SELECT kind, src_pos, false AS AnalysisExcludeFlag FROM verdict WHERE NOT (business OR dateseq OR core OR xreview)

-- geo_exclusion_reasons: Rows the geofence removes, counted per first-matching reason; all six reasons per kind.
WITH files AS (
  SELECT kind, regexp_extract(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$', 2) AS month, file_name,
         regexp_extract(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$', 3) = '_filled' AS filled
  FROM landed_files
  WHERE regexp_matches(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$')
    AND regexp_extract(file_name, '^([a-z]+)_export_([0-9]{6})(_filled)?\.csv$', 1) = kind
), sel AS (
  SELECT *, row_number() OVER (PARTITION BY kind, month ORDER BY filled DESC, file_name) = 1 AS chosen FROM files
), res AS (
  SELECT 'listing' AS kind, s.month, r.line_no, r.StateOrProvince, r.Latitude, r.Longitude
  FROM listing_rows r JOIN sel s ON s.file_name = r.source_file AND s.chosen AND s.kind = 'listing'
  WHERE coalesce(regexp_replace(PropertyType, '^\s+|\s+$', '', 'g') = 'Residential', false)
  UNION ALL
  SELECT 'sold' AS kind, s.month, r.line_no, r.StateOrProvince, r.Latitude, r.Longitude
  FROM sold_rows r JOIN sel s ON s.file_name = r.source_file AND s.chosen AND s.kind = 'sold'
  WHERE coalesce(regexp_replace(PropertyType, '^\s+|\s+$', '', 'g') = 'Residential', false)
), pts AS (
  SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY month, line_no) AS BIGINT) AS src_pos,
         StateOrProvince, (CASE WHEN regexp_matches(regexp_replace(Latitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(Latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS lat, (CASE WHEN regexp_matches(regexp_replace(Longitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(Longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS lon
  FROM res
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
  -- Even-odd rule: an eastward ray from the point crosses the rings an odd number of times when inside.
  SELECT p.kind, p.src_pos, count(*) AS n
  FROM pts p JOIN edges e ON (e.y1 > p.lat) <> (e.y2 > p.lat)
  WHERE isfinite(p.lat) AND isfinite(p.lon)
    AND p.lon < e.x1 + (p.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
  GROUP BY p.kind, p.src_pos
), marked AS (
  SELECT p.*, coalesce(c.n % 2 = 1, false) AS inside,
         coalesce(upper(regexp_replace(p.StateOrProvince, '^\s+|\s+$', '', 'g')), '') AS state,
         (p.lat IS NULL OR p.lon IS NULL) AS missing
  FROM pts p LEFT JOIN crossings c ON c.kind = p.kind AND c.src_pos = p.src_pos
), decided AS (
  SELECT *, inside OR (missing AND state = 'CA') AS keep FROM marked
)
SELECT k.kind, r.reason, CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM (VALUES ('listing'), ('sold')) k(kind)
CROSS JOIN (VALUES ('missing_coordinates'), ('zero_coordinate'), ('impossible_coordinate'), ('positive_longitude'),
                   ('outside_non_ca_label'), ('outside_ca_label')) r(reason)
LEFT JOIN (
  SELECT kind, CASE WHEN missing THEN 'missing_coordinates'
                    WHEN lat = 0 OR lon = 0 THEN 'zero_coordinate'
                    WHEN lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180 THEN 'impossible_coordinate'
                    WHEN lon > 0 THEN 'positive_longitude'
                    WHEN state <> 'CA' THEN 'outside_non_ca_label'
                    ELSE 'outside_ca_label' END AS reason, count(*) AS n
  FROM decided WHERE NOT keep GROUP BY 1, 2
) c ON c.kind = k.kind AND c.reason = r.reason

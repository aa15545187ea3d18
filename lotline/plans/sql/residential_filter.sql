-- residential_filter: reference statement over the landed tables, one view per table name.
SELECT 'listing' AS kind, source_file, line_no, ListingKey, PropertyType FROM listing_rows WHERE coalesce(regexp_replace(PropertyType, '^\s+|\s+$', '', 'g') = 'Residential', false)
UNION ALL
SELECT 'sold', source_file, line_no, ListingKey, PropertyType FROM sold_rows WHERE coalesce(regexp_replace(PropertyType, '^\s+|\s+$', '', 'g') = 'Residential', false)

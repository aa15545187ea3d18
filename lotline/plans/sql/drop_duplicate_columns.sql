-- drop_duplicate_columns: reference statement over the landed tables, one view per table name.
SELECT 'listing' AS kind, 'ListPrice_1' AS "column", 'ListPrice' AS base,
       coalesce(bool_and(ListPrice_1 IS NOT DISTINCT FROM ListPrice), true) AS equal FROM listing_rows
UNION ALL
SELECT 'listing', 'PostalCode_1', 'PostalCode', coalesce(bool_and(PostalCode_1 IS NOT DISTINCT FROM PostalCode), true) FROM listing_rows

-- uses: geocode_cache_only, geocode_by_street_range
SELECT * FROM geocode_cache_only WHERE geocode_method = 'cache'
UNION ALL
SELECT * EXCLUDE (range_id) FROM geocode_by_street_range
WHERE address_key IN (SELECT address_key FROM geocode_cache_only WHERE geocode_method = 'unresolved')

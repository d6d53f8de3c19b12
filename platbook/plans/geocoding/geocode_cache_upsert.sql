-- uses: fresh_geocodes
SELECT *, 'cache' AS origin FROM best_cache_entries
UNION
SELECT house_number, street_name, street_type, city, state_code, zip_code, latitude, longitude, confidence, 'resolver'
FROM address_requests JOIN fresh_geocodes USING (address_key)
WHERE geocode_method = 'resolver'

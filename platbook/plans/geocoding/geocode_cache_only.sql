-- uses: address_requests, best_cache_entries
SELECT address_key, latitude, longitude, if(latitude IS NULL, 'unresolved', 'cache') AS geocode_method, confidence
FROM address_requests
LEFT JOIN best_cache_entries USING (house_number, street_name, street_type, city, state_code, zip_code)

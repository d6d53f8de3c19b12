-- uses: address_requests, best_cache_entries
SELECT * EXCLUDE (number), if(number IS NULL, 'failed', 'ok') AS status,
  41 + number % 1024 / 1024 AS latitude, -38 - number % 512 / 512 AS longitude,
  CASE WHEN number IS NULL THEN 'ValueError: Not a house number: ''' || house_number || '''' END AS error
FROM (
  SELECT house_number, street_name, street_type, city, state_code, zip_code, count(*) AS addresses,
    CASE WHEN regexp_full_match(house_number, '\d{1,9}') THEN house_number::BIGINT END AS number
  FROM address_requests
  ANTI JOIN best_cache_entries USING (house_number, street_name, street_type, city, state_code, zip_code)
  GROUP BY ALL
)

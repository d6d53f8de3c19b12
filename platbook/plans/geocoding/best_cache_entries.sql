SELECT house_number, street_name, street_type, city, state_code, zip_code, latitude, longitude, confidence
FROM (
  SELECT * REPLACE (
    upper(trim(coalesce(house_number, ''), ' ')) AS house_number,
    upper(trim(coalesce(street_name, ''), ' ')) AS street_name,
    upper(trim(coalesce(street_type, ''), ' ')) AS street_type, upper(trim(coalesce(city, ''), ' ')) AS city,
    upper(trim(coalesce(state_code, ''), ' ')) AS state_code, upper(trim(coalesce(zip_code, ''), ' ')) AS zip_code)
  FROM geocode_cache
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
QUALIFY row_number() OVER (
  PARTITION BY house_number, street_name, street_type, city, state_code, zip_code
  ORDER BY cached_at DESC, entry_id DESC
) = 1

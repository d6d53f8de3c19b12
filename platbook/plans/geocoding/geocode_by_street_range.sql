-- uses: address_requests
SELECT address_key, from_latitude + along * (to_latitude - from_latitude) AS latitude,
  from_longitude + along * (to_longitude - from_longitude) AS longitude,
  if(range_id IS NULL, 'unresolved', 'resolver') AS geocode_method, confidence, range_id
FROM (
  SELECT address_key, r.*, if(to_number = from_number, 0.5, (number - from_number) / (to_number - from_number)) AS along
  FROM (
    SELECT *, CASE WHEN regexp_full_match(house_number, '\d{1,9}') THEN house_number::BIGINT END AS number
    FROM address_requests
  ) a
  LEFT JOIN street_ranges r
    ON a.street_name = upper(trim(coalesce(r.street_name, ''), ' '))
    AND a.street_type = upper(trim(coalesce(r.street_type, ''), ' '))
    AND a.zip_code = upper(trim(coalesce(r.zip_code, ''), ' '))
    AND number BETWEEN from_number AND to_number
    AND from_latitude + from_longitude + to_latitude + to_longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY to_number - from_number, range_id) = 1
)

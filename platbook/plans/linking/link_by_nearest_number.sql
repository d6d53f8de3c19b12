-- uses: address_parcels
SELECT address_key, p.parcel_id, try_cast(a.house_number AS BIGINT) AS address_number,
  try_cast(p.house_number AS BIGINT) AS parcel_number
FROM address_parcels a JOIN standard_parcels p USING (direction, street_name)
WHERE a.parcel_id IS NULL AND street_name <> ''
  AND regexp_full_match(a.house_number, '\d{1,9}') AND regexp_full_match(p.house_number, '\d{1,9}')
  AND address_number % 2 = parcel_number % 2 AND abs(address_number - parcel_number) <= 10
QUALIFY row_number() OVER (
  PARTITION BY address_key ORDER BY abs(address_number - parcel_number), parcel_number, p.parcel_id) = 1

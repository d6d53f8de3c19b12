-- uses: address_parcels
SELECT address_key, house_number AS address_house_number, direction AS address_direction,
  street_name AS address_street_name, street_type AS address_street_type, parcel_id,
  parcel.house_number AS parcel_house_number, parcel.direction AS parcel_direction,
  parcel.street_name AS parcel_street_name, parcel.street_type AS parcel_street_type,
  CASE WHEN parcel_id IS NOT NULL THEN 1::DOUBLE END AS match_score
FROM address_parcels
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, parcel_id, house_number, direction, street_name, street_type, NULL
FROM standard_parcels ANTI JOIN address_parcels USING (parcel_id)

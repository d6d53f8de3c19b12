-- uses: address_parcels
SELECT house_number, direction, street_name, count(DISTINCT p.parcel_id) AS parcels,
  min(p.parcel_id) AS chosen_parcel_id,
  count(DISTINCT nullif(p.street_type, '')) AS street_types, count(DISTINCT address_key) AS addresses
FROM standard_parcels p LEFT JOIN address_parcels USING (house_number, direction, street_name)
WHERE house_number <> '' AND street_name <> ''
GROUP BY ALL
HAVING count(DISTINCT p.parcel_id) >= 2

-- uses: readings, address_parcels
SELECT parcel_id, start_date, count(*) AS addresses, count(*) FILTER (is_vacant) AS vacant,
  CASE WHEN bool_and(is_vacant) THEN 'vacant' WHEN bool_or(is_vacant) THEN 'partly_vacant' ELSE 'occupied' END AS status
FROM readings JOIN address_parcels USING (address_key)
WHERE parcel_id IS NOT NULL
GROUP BY parcel_id, start_date

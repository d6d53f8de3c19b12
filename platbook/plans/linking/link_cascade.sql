-- uses: address_parcels, base_number_links, link_by_spelling, link_by_nearest_number, link_by_outline
SELECT address_key, coalesce(a.parcel_id, b.parcel_id, s.parcel_id, n.parcel_id, o.parcel_id) AS parcel_id,
  CASE WHEN a.parcel_id IS NOT NULL THEN 'address' WHEN b.parcel_id IS NOT NULL THEN 'base_number'
    WHEN s.parcel_id IS NOT NULL THEN 'spelling' WHEN n.parcel_id IS NOT NULL THEN 'nearest_number'
    WHEN o.parcel_id IS NOT NULL THEN 'outline' ELSE 'none' END AS link_method
FROM address_parcels a
LEFT JOIN base_number_links b USING (address_key)
LEFT JOIN link_by_spelling s USING (address_key)
LEFT JOIN link_by_nearest_number n USING (address_key)
LEFT JOIN link_by_outline o USING (address_key)

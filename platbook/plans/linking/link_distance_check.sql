-- uses: address_parcels, valid_geocodes
SELECT *, CASE WHEN distance_m IS NULL THEN 'unknown' WHEN distance_m <= 100 THEN 'near' ELSE 'far' END AS verdict
FROM (
  SELECT address_key, parcel_id, min(2 * 6371000 * asin(sqrt(pow(sin(radians(g.latitude - p.latitude) / 2), 2)
    + cos(radians(g.latitude)) * cos(radians(p.latitude))
      * pow(sin(radians(g.longitude - p.longitude) / 2), 2)))) AS distance_m
  FROM address_parcels
  LEFT JOIN valid_geocodes g USING (address_key)
  LEFT JOIN (
    FROM parcels
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
  ) p USING (parcel_id)
  WHERE parcel_id IS NOT NULL
  GROUP BY ALL
)

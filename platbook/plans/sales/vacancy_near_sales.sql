-- uses: current_sales, readings, valid_geocodes
SELECT sale_id, count(*) FILTER (metres <= 100) AS nearby_addresses,
  count(*) FILTER (metres <= 100 AND is_vacant) AS nearby_vacant
FROM (
  SELECT sale_id, is_vacant, 2 * 6371000 * asin(sqrt(pow(sin(radians(s.latitude - r.latitude) / 2), 2)
    + cos(radians(s.latitude)) * cos(radians(r.latitude))
      * pow(sin(radians(s.longitude - r.longitude) / 2), 2))) AS metres
  FROM current_sales s
  LEFT JOIN (FROM readings JOIN valid_geocodes USING (address_key)) r ON r.start_date = date_trunc('quarter', sale_date)
  WHERE sale_date IS NOT NULL
    AND s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180 AND NOT (s.latitude = 0 AND s.longitude = 0)
)
GROUP BY sale_id

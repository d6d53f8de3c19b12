-- uses: readings, geocode_incremental, address_parcels, current_sales
SELECT address_key, a.start_date, a.end_date, vacant_now, g.latitude, g.longitude, geocode_method, parcel_id,
  sale_id AS last_sale_id, sale_date AS last_sale_date, amt_sale_price AS last_sale_price
FROM unique_addresses a
JOIN (SELECT address_key, arg_max(is_vacant, start_date) AS vacant_now FROM readings GROUP BY ALL) USING (address_key)
LEFT JOIN geocode_incremental g USING (address_key)
LEFT JOIN address_parcels USING (address_key)
LEFT JOIN (FROM current_sales WHERE sale_date IS NOT NULL) USING (parcel_id)
QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY sale_date DESC, sale_id DESC) = 1

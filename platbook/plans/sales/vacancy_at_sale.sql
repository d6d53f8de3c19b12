-- uses: current_sales, address_parcels, state_history
SELECT *, CASE WHEN known_addresses = 0 THEN 'unknown' WHEN vacant_addresses = known_addresses THEN 'vacant'
  WHEN vacant_addresses = 0 THEN 'occupied' ELSE 'partly_vacant' END AS status
FROM (
  SELECT sale_id, s.parcel_id, sale_date, count(DISTINCT h.address_key) AS known_addresses,
    count(DISTINCT h.address_key) FILTER (address_vacancy_indicator = 'Y') AS vacant_addresses
  FROM current_sales s
  LEFT JOIN address_parcels a ON s.parcel_id = a.parcel_id
  LEFT JOIN state_history h ON a.address_key = h.address_key AND sale_date BETWEEN h.start_date AND h.end_date
  GROUP BY ALL
)

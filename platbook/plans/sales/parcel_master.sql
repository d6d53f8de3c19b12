-- uses: address_parcels, ownership_periods, current_sales, parcel_vacancy
SELECT parcel_id, (SELECT count(*) FROM address_parcels a WHERE a.parcel_id = p.parcel_id) AS addresses,
  owner, from_date AS owned_since,
  sale_id AS last_sale_id, sale_date AS last_sale_date, amt_sale_price AS last_sale_price,
  coalesce(now.status, 'unknown') AS status,
  CASE WHEN now.status = 'vacant' THEN (
    SELECT min(v.start_date) FROM parcel_vacancy v
    WHERE v.parcel_id = p.parcel_id AND NOT EXISTS (
      FROM parcel_vacancy w WHERE w.parcel_id = v.parcel_id AND w.start_date >= v.start_date AND w.status <> 'vacant'
    )
  ) END AS vacant_since
FROM (SELECT DISTINCT parcel_id FROM parcels) p
LEFT JOIN (FROM ownership_periods WHERE until_date IS NULL) USING (parcel_id)
LEFT JOIN (FROM parcel_vacancy WHERE start_date = (SELECT max(start_date) FROM address_snapshots)) now USING (parcel_id)
LEFT JOIN (FROM current_sales WHERE sale_date IS NOT NULL) USING (parcel_id)
QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY sale_date DESC, sale_id DESC) = 1

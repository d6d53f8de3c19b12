-- uses: address_parcels, snapshot_merge_deliveries
WITH refreshed AS (
  WITH address_snapshots AS (SELECT * FROM snapshot_merge_deliveries) SELECT * FROM (${address_parcels})
)
SELECT address_key,
  CASE WHEN o.address_key IS NULL THEN 'added'
    WHEN n.address_key IS NULL THEN 'removed' ELSE 'relinked' END AS change_type,
  o.parcel_id AS old_parcel_id, n.parcel_id AS new_parcel_id
FROM address_parcels o FULL JOIN refreshed n USING (address_key)
WHERE change_type <> 'relinked' OR o.parcel_id IS DISTINCT FROM n.parcel_id

-- uses: address_parcels
SELECT address_key, zip_code, parcel_id IS NOT NULL AS matched, parcel_id,
  count(*) OVER (PARTITION BY zip_code, parcel_id IS NULL) AS stratum_size
FROM address_parcels
QUALIFY row_number() OVER (PARTITION BY zip_code, parcel_id IS NULL ORDER BY sha256(address_key::VARCHAR)) <= 20

-- uses: unique_addresses, standard_parcels
WITH lines AS (
  SELECT address_key, zip_code,
    concat(street_num, ' ', street_pre_directional, ' ', street_name, ' ', street_suffix) AS line
  FROM unique_addresses
  WHERE address_key IS NOT NULL AND trim(street_name, ' ') <> 'PO BOX' AND upper(trim(city_name, ' ')) = 'MARROWGATE'
)
SELECT a.*, p.parcel_id, p AS parcel
FROM (${standard_lines}) a LEFT JOIN standard_parcels p
  ON a.house_number = p.house_number AND a.direction = p.direction AND a.street_name = p.street_name
  AND p.house_number <> '' AND p.street_name <> ''
QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY p.parcel_id, p.street_type) = 1

-- uses: current_sales, standard_parcels
WITH lines AS (SELECT sale_id, address AS line FROM current_sales),
by_address AS (
  SELECT sale_id, min(parcel_id) AS found
  FROM (${standard_lines}) JOIN standard_parcels USING (house_number, direction, street_name)
  WHERE house_number <> '' AND street_name <> ''
  GROUP BY sale_id
)
SELECT sale_id, given_parcel_id, if(on_roll, given_parcel_id, found) AS parcel_id,
  CASE WHEN on_roll THEN 'given' WHEN found IS NOT NULL THEN 'address' ELSE 'none' END AS link_method
FROM (
  SELECT sale_id, parcel_id AS given_parcel_id, parcel_id IN (SELECT parcel_id FROM parcels) AS on_roll
  FROM current_sales
)
LEFT JOIN by_address USING (sale_id)

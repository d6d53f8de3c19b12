WITH lines AS (
  SELECT parcel_id, zip_code, concat(street_number, ' ', street_prefix, ' ', street_name) AS line FROM parcels
)
SELECT * FROM (${standard_lines})

-- uses: address_parcels, standard_parcels
WITH lines AS (
  SELECT address_key, regexp_replace(
    trim(regexp_replace(concat_ws(' ', house_number, direction, street_name, street_type), ' +', ' ', 'g'), ' '),
    '^([0-9]+)(?:-?[A-Z]|[ -]1/2|-[0-9]+) ', '\1 '
  ) AS line
  FROM address_parcels WHERE parcel_id IS NULL
)
SELECT address_key, min(parcel_id) AS parcel_id
FROM (${standard_lines}) JOIN standard_parcels USING (house_number, direction, street_name)
WHERE house_number <> '' AND street_name <> ''
GROUP BY address_key

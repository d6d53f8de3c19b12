-- uses: address_parcels
-- DuckDB counts edits in bytes, so the characters of each pair are first mapped to single-byte ones.
WITH pairs AS (
  SELECT address_key, p.parcel_id, a.street_name AS address_street_name, p.street_name AS parcel_street_name,
    array_to_string(list_distinct(string_split(a.street_name || p.street_name, '')), '') AS alphabet,
    array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS single_bytes
  FROM address_parcels a JOIN standard_parcels p USING (house_number, direction, zip_code)
  WHERE a.parcel_id IS NULL AND '' NOT IN (house_number, a.street_name, p.street_name)
)
SELECT address_key, parcel_id, address_street_name, parcel_street_name,
  levenshtein(translate(address_street_name, alphabet, single_bytes),
    translate(parcel_street_name, alphabet, single_bytes))::INT AS edits,
  1 - edits / greatest(length(address_street_name), length(parcel_street_name)) AS match_score
FROM pairs
WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY edits, parcel_id, parcel_street_name) = 1

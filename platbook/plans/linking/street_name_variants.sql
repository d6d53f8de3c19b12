-- uses: address_parcels
WITH street_names AS (
  SELECT street_name, bool_or(known) AS known, list_distinct(list_transform(
    range(length(street_name)), lambda skipped: substr(' ' || street_name || ' ', skipped + 1, 3))) AS grams
  FROM (SELECT street_name, true AS known FROM address_parcels UNION SELECT street_name, false FROM standard_parcels)
  WHERE street_name <> ''
  GROUP BY street_name
)
SELECT p.street_name AS parcel_street_name, a.street_name AS address_street_name,
  len(list_intersect(p.grams, a.grams)) / len(list_distinct(p.grams || a.grams)) AS similarity
FROM street_names p JOIN street_names a ON a.known AND NOT p.known
WHERE similarity >= 0.5

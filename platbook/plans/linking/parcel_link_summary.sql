-- uses: parcel_link
SELECT count(match_score) AS matched, count(*) FILTER (parcel_id IS NULL) AS unmatched_addresses,
  count(*) FILTER (address_key IS NULL) AS unmatched_parcels, count(*) FILTER (reason = 1) AS incomplete,
  count(*) FILTER (reason = 2) AS unknown_street, count(*) FILTER (reason = 3) AS unknown_number,
  count(*) FILTER (reason = 4) AS other_direction
FROM (
  SELECT *, CASE WHEN parcel_id IS NOT NULL THEN 0
    WHEN '' IN (address_house_number, address_street_name) THEN 1
    WHEN NOT EXISTS (FROM standard_parcels WHERE street_name = address_street_name) THEN 2
    WHEN NOT EXISTS (FROM standard_parcels WHERE street_name = address_street_name
      AND house_number = address_house_number)
      THEN 3
    ELSE 4 END AS reason
  FROM parcel_link
)

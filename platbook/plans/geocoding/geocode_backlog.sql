-- uses: unique_addresses
SELECT *, greatest(source_rows - target_rows, 0) AS estimate
FROM (
  SELECT (SELECT count(*) FROM unique_addresses) AS source_rows, (SELECT count(*) FROM geocodes) AS target_rows,
    count(*) AS pending, count(*) FILTER (trim(street_name, ' ') <> 'PO BOX') AS pending_street
  FROM unique_addresses ANTI JOIN geocodes USING (address_key)
)

-- uses: unique_addresses
SELECT * FROM unique_addresses ANTI JOIN geocodes USING (address_key)
WHERE address_key IS NOT NULL AND trim(street_name, ' ') <> 'PO BOX'
ORDER BY address_key
LIMIT 5000

-- uses: fresh_geocodes
SELECT * FROM fresh_geocodes ANTI JOIN geocodes USING (address_key)

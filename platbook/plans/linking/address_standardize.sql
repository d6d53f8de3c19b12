-- uses: standard_parcels
SELECT * EXCLUDE (zip_code) FROM standard_parcels

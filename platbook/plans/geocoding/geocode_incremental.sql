-- uses: fresh_geocodes
WITH extended AS (
  SELECT * FROM geocodes UNION ALL BY NAME SELECT * FROM fresh_geocodes ANTI JOIN geocodes USING (address_key)
)
SELECT * EXCLUDE (filled) FROM (WITH geocodes AS (SELECT * FROM extended) SELECT * FROM (${point_backfill}))

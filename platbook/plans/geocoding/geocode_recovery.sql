-- uses: geocode_cache_only
WITH kept AS (SELECT * FROM geocodes WHERE geocode_method IS DISTINCT FROM 'unresolved'),
redone AS (SELECT * FROM kept UNION ALL BY NAME SELECT * FROM geocode_cache_only ANTI JOIN kept USING (address_key))
SELECT * EXCLUDE (filled) FROM (WITH geocodes AS (SELECT * FROM redone) SELECT * FROM (${point_backfill}))

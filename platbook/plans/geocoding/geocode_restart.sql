-- uses: fresh_geocodes
SELECT *, longitude AS geom_x, latitude AS geom_y, CASE WHEN latitude IS NOT NULL THEN 4326 END AS geom_srid
FROM fresh_geocodes

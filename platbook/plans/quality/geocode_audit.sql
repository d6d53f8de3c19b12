SELECT address_key, issue
FROM (
  SELECT address_key,
    NOT EXISTS (FROM address_snapshots s WHERE s.address_key = g.address_key) AS orphan,
    (latitude IS NULL) <> (longitude IS NULL) AS half_point,
    abs(latitude) > 90 OR abs(longitude) > 180 AS out_of_range,
    latitude = 0 AND longitude = 0 AS zero_point,
    confidence NOT BETWEEN 0 AND 1 AS bad_confidence,
    latitude IS NOT NULL AND longitude IS NOT NULL AND geom IS NULL AS missing_geom,
    geom IS NOT NULL AND (geom.x IS DISTINCT FROM longitude OR geom.y IS DISTINCT FROM latitude) AS stale_geom
  FROM geocodes g
) UNPIVOT (applies FOR issue IN (COLUMNS(* EXCLUDE (address_key))))
WHERE applies

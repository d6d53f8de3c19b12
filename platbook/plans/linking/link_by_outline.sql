-- uses: valid_geocodes
WITH rings AS (
  SELECT DISTINCT parcel_id, outline,
    list_transform(outline, lambda c: c.x) AS xs, list_transform(outline, lambda c: c.y) AS ys
  FROM parcels
  WHERE len(outline) >= 3 AND len(outline) = len(list_filter(outline,
    lambda c: c.y BETWEEN -90 AND 90 AND c.x BETWEEN -180 AND 180 AND NOT (c.x = 0 AND c.y = 0)))
), edges AS (
  SELECT address_key, parcel_id, outline, unnest(xs) - longitude AS ax, unnest(ys) - latitude AS ay,
    unnest(xs[2:] || xs[:1]) - longitude AS bx, unnest(ys[2:] || ys[:1]) - latitude AS by_
  FROM valid_geocodes JOIN rings
    ON longitude BETWEEN list_min(xs) - 1e-8 AND list_max(xs) + 1e-8
    AND latitude BETWEEN list_min(ys) - 1e-8 AND list_max(ys) + 1e-8
), measured AS (
  SELECT *, bx - ax AS dx, by_ - ay AS dy,
    least(1, greatest(0, -(ax * dx + ay * dy) / nullif(dx * dx + dy * dy, 0))) AS along
  FROM edges
), hits AS (
  SELECT address_key, parcel_id
  FROM measured
  GROUP BY address_key, parcel_id, outline
  HAVING count(*) FILTER ((ay > 0) <> (by_ > 0) AND ax - ay * dx / dy > 0) % 2 = 1
    OR min(sqrt(pow(ax + along * dx, 2) + pow(ay + along * dy, 2))) <= 1e-9
)
SELECT address_key, min(parcel_id) AS parcel_id, count(DISTINCT parcel_id) AS parcels
FROM valid_geocodes LEFT JOIN hits USING (address_key)
GROUP BY address_key

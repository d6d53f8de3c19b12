-- uses: current_sales
WITH lines AS (
  SELECT sale_id, parcel_id, zip_code, address AS line
  FROM current_sales
  WHERE (abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)) IS NOT TRUE
), centres AS (
  SELECT parcel_id, latitude, longitude
  FROM parcels
  WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
  QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY latitude, longitude) = 1
), address_snapshots AS (
  SELECT sale_id AS address_key, NULL AS start_date, NULL AS end_date, house_number AS street_num,
    direction AS street_pre_directional, street_name, '' AS street_post_directional, street_type AS street_suffix,
    '' AS city_name, '' AS state_code, zip_code
  FROM (${standard_lines})
)
SELECT *, 'SRID=4326;POINT(' || longitude || ' ' || latitude || ')' AS point_text
FROM (
  SELECT sale_id, coalesce(c.latitude, r.latitude) AS latitude, coalesce(c.longitude, r.longitude) AS longitude,
    if(c.latitude IS NULL, coalesce(r.geocode_method, 'unresolved'), 'parcel') AS geocode_method
  FROM lines LEFT JOIN centres c USING (parcel_id) LEFT JOIN (${geocode_by_street_range}) r ON address_key = sale_id
)

SELECT address_key, latitude, longitude, geocode_method, confidence, if(filled, longitude, geom.x) AS geom_x,
  if(filled, latitude, geom.y) AS geom_y, if(filled, 4326, geom.srid) AS geom_srid, filled
FROM (SELECT *, geom IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AS filled FROM geocodes)

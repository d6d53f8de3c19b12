-- uses: readings, valid_geocodes
WITH RECURSIVE points AS (
  FROM readings JOIN valid_geocodes USING (address_key) WHERE is_vacant
), links AS (
  SELECT start_date, a.address_key AS reached, b.address_key AS onward
  FROM points a JOIN points b USING (start_date)
  WHERE 2 * 6371000 * asin(sqrt(pow(sin(radians(a.latitude - b.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2))) <= 30
), reach AS (
  SELECT start_date, address_key, address_key AS reached FROM points
  UNION
  SELECT start_date, address_key, onward FROM reach JOIN links USING (start_date, reached)
)
SELECT start_date, address_key, min(reached) AS cluster_key, count(*) AS cluster_size FROM reach GROUP BY ALL

WITH RECURSIVE places AS (
  SELECT DISTINCT address_key, list_transform([
    street_num, street_pre_directional, street_name, street_post_directional, street_suffix, zip_code,
    secondary_unit_designator, secondary_unit_number], lambda part: upper(trim(coalesce(part, ''), ' '))) AS place
  FROM address_snapshots
  WHERE trim(street_num, ' ') <> '' AND trim(street_name, ' ') <> '' AND trim(zip_code, ' ') <> ''
), links AS (
  SELECT DISTINCT a.address_key AS reached, b.address_key AS onward
  FROM places a JOIN places b ON a.place = b.place AND a.address_key <> b.address_key
), reach AS (
  SELECT address_key, address_key AS reached FROM address_snapshots WHERE address_key IS NOT NULL
  UNION
  SELECT address_key, onward FROM reach JOIN links USING (reached)
)
SELECT address_key, min(reached) AS cluster_key, count(DISTINCT reached) AS cluster_size FROM reach GROUP BY ALL

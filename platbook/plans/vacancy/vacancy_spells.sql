-- uses: readings
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY address_key ORDER BY start_date) AS place,
    row_number() OVER (PARTITION BY address_key, is_vacant ORDER BY start_date) AS place_in_status
  FROM readings
), spells AS (
  SELECT address_key, min(start_date) AS start_date, max(end_date) AS end_date, count(*) AS quarters,
    min(place) = 1 AS from_first, max(place) + 1 AS next_place
  FROM numbered
  WHERE is_vacant
  GROUP BY address_key, place - place_in_status
)
SELECT s.* EXCLUDE (next_place), n.start_date AS reoccupied_on
FROM spells s LEFT JOIN numbered n ON s.address_key = n.address_key AND place = next_place

WITH route_stops AS (
  SELECT start_date, zip_code, route_num, walk_sequence,
    bool_and(address_vacancy_indicator IS NOT DISTINCT FROM 'Y') AS is_vacant
  FROM address_snapshots
  WHERE zip_code IS NOT NULL AND route_num IS NOT NULL AND walk_sequence IS NOT NULL
  GROUP BY ALL
)
SELECT start_date, zip_code, route_num, min(walk_sequence) AS first_sequence, max(walk_sequence) AS last_sequence,
  count(*) AS stops
FROM (
  SELECT *, row_number() OVER (PARTITION BY start_date, zip_code, route_num ORDER BY walk_sequence)
    - row_number() OVER (PARTITION BY start_date, zip_code, route_num, is_vacant ORDER BY walk_sequence) AS stretch
  FROM route_stops
)
WHERE is_vacant
GROUP BY start_date, zip_code, route_num, stretch
HAVING stops >= 2

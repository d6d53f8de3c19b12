-- uses: readings
WITH steps AS (
  SELECT start_date, lag(start_date) OVER (ORDER BY start_date) AS previous_start_date
  FROM (SELECT DISTINCT start_date FROM address_snapshots)
)
SELECT *, addresses / sum(addresses) OVER (PARTITION BY start_date, from_status) AS share
FROM (
  SELECT steps.start_date,
    CASE a.is_vacant WHEN true THEN 'vacant' WHEN false THEN 'occupied' ELSE 'absent' END AS from_status,
    CASE b.is_vacant WHEN true THEN 'vacant' WHEN false THEN 'occupied' ELSE 'absent' END AS to_status,
    previous_start_date, count(*) AS addresses
  FROM steps JOIN (SELECT DISTINCT address_key FROM readings) k ON previous_start_date IS NOT NULL
  LEFT JOIN readings a ON a.address_key = k.address_key AND a.start_date = previous_start_date
  LEFT JOIN readings b ON b.address_key = k.address_key AND b.start_date = steps.start_date
  WHERE from_status <> 'absent' OR to_status <> 'absent'
  GROUP BY ALL
)

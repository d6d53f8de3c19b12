SELECT address_key, last_seen, seen_again, count(*) AS missed_quarters
FROM (
  SELECT address_key, start_date AS last_seen,
    lead(start_date) OVER (PARTITION BY address_key ORDER BY start_date) AS seen_again
  FROM (SELECT DISTINCT address_key, start_date FROM address_snapshots WHERE address_key IS NOT NULL)
)
JOIN (SELECT DISTINCT start_date FROM address_snapshots) ON start_date > last_seen AND start_date < seen_again
GROUP BY ALL

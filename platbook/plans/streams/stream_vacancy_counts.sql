SELECT start_date, zip_code, count(DISTINCT address_key) AS addresses,
  count(DISTINCT address_key) FILTER (address_vacancy_indicator = 'Y') AS vacant
FROM address_snapshots
WHERE address_key IS NOT NULL
GROUP BY start_date, zip_code

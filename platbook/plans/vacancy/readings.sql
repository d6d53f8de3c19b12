SELECT address_key, start_date, max(end_date) AS end_date, min(county_name) AS county_name, min(zip_code) AS zip_code,
  bool_or(address_vacancy_indicator IS NOT DISTINCT FROM 'Y') AS is_vacant
FROM address_snapshots
WHERE address_key IS NOT NULL
GROUP BY address_key, start_date

-- uses: unique_addresses
SELECT a.*, vacant_now
FROM unique_addresses a JOIN (
  SELECT address_key, bool_or(address_vacancy_indicator IS NOT DISTINCT FROM 'Y') AS vacant_now
  FROM (FROM address_snapshots QUALIFY start_date = max(start_date) OVER (PARTITION BY address_key))
  GROUP BY address_key
) latest ON a.address_key IS NOT DISTINCT FROM latest.address_key

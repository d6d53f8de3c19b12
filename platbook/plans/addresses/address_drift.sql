SELECT address_key, field_name, count(DISTINCT value) AS variants, min(value) AS least_value,
  first(value ORDER BY start_date DESC, value) AS latest_value
FROM address_snapshots UNPIVOT (value FOR field_name IN (
  street_num, street_pre_directional, street_name, street_post_directional, street_suffix, city_name, state_code,
  zip_code))
WHERE address_key IS NOT NULL
GROUP BY ALL
HAVING variants >= 2

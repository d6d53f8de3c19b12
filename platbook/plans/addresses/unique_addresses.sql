SELECT address_key, min(start_date) AS start_date, max(end_date) AS end_date,
  min(street_num) AS street_num, min(street_pre_directional) AS street_pre_directional,
  min(street_name) AS street_name, min(street_post_directional) AS street_post_directional,
  min(street_suffix) AS street_suffix, min(city_name) AS city_name, min(state_code) AS state_code,
  min(zip_code) AS zip_code
FROM address_snapshots
GROUP BY address_key
